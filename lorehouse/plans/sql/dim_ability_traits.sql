-- needs: bridge_creature_abilities
WITH abilities AS (
    SELECT
        lower(ability_name) AS ability_name,
        min(generation_number) AS first_generation,
        count(*) FILTER (is_hidden) AS hidden_count,
        hidden_count > count(*) / 2 AS is_mostly_hidden
    FROM bridge_creature_abilities
    GROUP BY 1
),
tiers(tier, names) AS (
    VALUES
        ('S', ['bruhal-aura', 'crenov-pulse']),
        ('A', ['belelm-sense', 'cavkov-grip', 'dovwex-aura']),
        ('B', ['dolral-hide', 'drathu-sense', 'elmzev-grip']),
        ('C', ['baxbel-hide', 'kellom-gift']),
        ('D', ['fenisk-sense', 'galorv-grip']),
        ('F', ['hovxor-sense', 'iskdov-grip'])
),
families(place, word, effect, style) AS (
    VALUES
        (0, '-sense', 'Stat Modifier', NULL),
        (1, '-pulse', 'Damage Boost', 'Offensive'),
        (2, '-hide', 'Defensive', 'Defensive'),
        (3, '-grip', 'Contact Effect', 'Support'),
        (4, '-aura', 'Opponent Effect', 'Support'),
        (5, '-gift', 'Item Effect', 'Utility')
)
SELECT
    *,
    coalesce((SELECT tier FROM tiers WHERE list_contains(names, ability_name)), 'Unclassified') AS tier,
    coalesce(
        (SELECT arg_min(effect, place) FROM families WHERE contains(ability_name, word)), 'Other'
    ) AS effect_type,
    coalesce(
        (SELECT arg_min(style, place) FROM families WHERE contains(ability_name, word)), 'Balanced'
    ) AS battle_style,
    CASE
        WHEN ability_name = 'belelm-sense' THEN 'Attack'
        WHEN ability_name = 'cavkov-sense' THEN 'Special Attack'
        WHEN ability_name = 'drathu-sense' THEN 'Speed'
        WHEN ability_name = 'fenisk-sense' THEN 'Defense'
        WHEN ability_name = 'hovxor-sense' THEN 'HP/Recovery'
        WHEN contains(ability_name, '-sense') THEN 'Mixed'
    END AS primary_stat
FROM abilities
