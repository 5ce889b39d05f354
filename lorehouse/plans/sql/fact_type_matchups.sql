-- needs: typed_creatures, linked_lookups
WITH defenders AS (
    SELECT DISTINCT unnest(types) ->> '$.type.name' AS defender_type
    FROM typed_creatures
),
primaries AS (
    SELECT primary_type AS defender_type, count(*) AS defender_count, sum(count(*)) OVER () AS total
    FROM typed_creatures
    GROUP BY 1
)
SELECT
    code AS attacker_type,
    defender_type,
    md5(code || '-' || defender_type) AS matchup_key,
    CASE
        WHEN list_contains(spared, defender_type) THEN 0
        WHEN list_contains(doubled, defender_type) THEN 2
        WHEN list_contains(halved, defender_type) THEN 0.5
        ELSE 1
    END::DOUBLE AS effectiveness,
    CASE effectiveness
        WHEN 0 THEN 'No effect'
        WHEN 2 THEN 'Super effective'
        WHEN 0.5 THEN 'Not very effective'
        ELSE 'Normal effectiveness'
    END AS effectiveness_category,
    defender_count,
    (2000 * defender_count + total) // (2 * total) / 10 AS defender_percentage,
    CASE
        WHEN defender_count > 60 THEN 'High'
        WHEN defender_count > 30 THEN 'Medium'
        ELSE 'Low'
    END AS strategic_importance
FROM defenders
LEFT JOIN primaries USING (defender_type)
JOIN linked_lookups ON endpoint = 'creature_types'
WHERE defender_type IS NOT NULL
