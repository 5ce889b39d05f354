-- needs: dim_creature_types
WITH categories(label, codes) AS (
    VALUES
        ('Primary Elemental', ['ember', 'tide', 'spark']),
        ('Secondary Elemental', ['moss', 'frost']),
        ('Physical', ['brawn', 'crag', 'dune']),
        ('Biological', ['venom', 'gale', 'swarm']),
        ('Special', ['mind', 'shade', 'dusk', 'charm']),
        ('Normal', ['plain']),
        ('Advanced', ['wyrm', 'alloy'])
)
SELECT
    type_name,
    len(weaknesses)::INT AS weakness_count,
    len(resistances)::INT AS resistance_count,
    len(immunities)::INT AS immunity_count,
    len(super_effective)::INT AS super_effective_count,
    coalesce((SELECT label FROM categories WHERE list_contains(codes, type_name)), 'Other') AS category,
    CASE
        WHEN type_name IN ('ember', 'tide', 'spark', 'moss', 'frost', 'mind', 'wyrm', 'dusk', 'charm')
            THEN 'Special'
        ELSE 'Physical'
    END AS damage_category
FROM dim_creature_types
