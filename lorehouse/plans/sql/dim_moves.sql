WITH parsed AS (
    SELECT
        id,
        try_cast(COLUMNS(['move_type', 'damage_class', 'generation', 'effect_entries']) AS JSON),
        coalesce(
            try_cast(regexp_extract(COLUMNS(['power', 'accuracy', 'priority']), '^\d{1,18}$') AS BIGINT), 0
        )
    FROM raw_moves
),
filled AS (
    SELECT
        id AS move_id,
        move_type ->> 'name' AS move_type,
        coalesce(damage_class ->> 'name', 'physical') AS damage_class,
        power,
        accuracy,
        priority,
        coalesce(
            try_cast(regexp_extract_all(generation ->> 'url', 'generation/(\d+)/', 1)[-1] AS BIGINT), 1
        ) AS generation_id,
        [
            e ->> 'effect' FOR e IN json_extract(effect_entries, '$[*]') IF (e ->> '$.language.name') = 'en'
        ][1] AS effect_text
    FROM parsed
),
wordings(place, label, words) AS (
    VALUES
        (1, 'Stat Boost', 'boost|raise|increase'),
        (2, 'Stat Reduction', 'lower|decrease|reduce'),
        (3, 'Paralyze', 'paralyze'),
        (4, 'Burn', 'burn'),
        (5, 'Poison', 'poison|toxic'),
        (6, 'Sleep', 'sleep'),
        (7, 'Freeze', 'freeze'),
        (8, 'Confusion', 'confus'),
        (9, 'Flinch', 'flinch'),
        (10, 'Trap', 'trap'),
        (11, 'Healing', 'heal|restore'),
        (12, 'Protection', 'protect'),
        (13, 'Critical Hit', 'critical'),
        (14, 'Priority', 'priority')
)
SELECT
    *,
    coalesce(
        (SELECT arg_min(label, place) FROM wordings WHERE regexp_matches(effect_text, words)),
        CASE
            WHEN priority > 0 THEN 'Priority'
            WHEN damage_class = 'status' THEN 'Status Effect'
            WHEN power > 0 THEN 'Direct Damage'
            ELSE 'Other'
        END
    ) AS effect_category,
    CASE
        WHEN damage_class = 'status' OR power = 0 THEN 'Status'
        WHEN power >= 110 THEN 'Extreme'
        WHEN power >= 90 THEN 'Very Strong'
        WHEN power >= 70 THEN 'Strong'
        WHEN power >= 40 THEN 'Medium'
        ELSE 'Weak'
    END AS power_category
FROM filled
