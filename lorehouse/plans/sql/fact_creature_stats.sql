-- needs: typed_creatures
WITH filled AS (
    SELECT
        creature_id,
        coalesce(
            COLUMNS(['hp', 'attack', 'defense', 'special_attack', 'special_defense', 'speed']),
            0 * total_base_stats
        ),
        total_base_stats
    FROM typed_creatures
)
SELECT
    *,
    (20 * (hp + defense + special_defense)::HUGEINT + 3) // 6 / 10 AS defensive_average,
    (20 * (attack + special_attack + speed)::HUGEINT + 3) // 6 / 10 AS offensive_average,
    CASE
        WHEN total_base_stats >= 580 THEN 'Elite'
        WHEN total_base_stats >= 500 THEN 'Strong'
        WHEN total_base_stats >= 420 THEN 'Average'
        ELSE 'Basic'
    END AS stat_class,
    CASE
        WHEN attack + special_attack - defense - special_defense > 20 THEN 'Offensive'
        WHEN attack + special_attack - defense - special_defense < -20 THEN 'Defensive'
        ELSE 'Balanced'
    END AS battle_focus,
    CASE
        WHEN attack - special_attack > 20 THEN 'Physical'
        WHEN attack - special_attack < -20 THEN 'Special'
        ELSE 'Mixed'
    END AS attack_preference
FROM filled
