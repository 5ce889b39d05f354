WITH typed AS (
    SELECT
        id,
        name,
        lower(try_cast(damage_class AS JSON) ->> 'name') = 'status' AS is_status,
        try_cast(regexp_extract(COLUMNS(['power', 'accuracy', 'pp', 'effect_chance']), '^\d{1,18}$') AS BIGINT)
    FROM raw_moves
)
SELECT
    id AS move_id,
    md5(id::VARCHAR) AS move_key,
    name AS move_name,
    coalesce(pp, 0) AS pp,
    coalesce(effect_chance, 0) AS effect_chance,
    CASE
        WHEN accuracy IS NULL THEN 'Always Hits'
        WHEN accuracy < 50 THEN 'Very Inaccurate'
        WHEN accuracy < 70 THEN 'Inaccurate'
        WHEN accuracy < 85 THEN 'Moderate'
        WHEN accuracy < 95 THEN 'Accurate'
        WHEN accuracy < 100 THEN 'Very Accurate'
        WHEN accuracy = 100 THEN 'Perfect'
        ELSE 'Unknown'
    END AS accuracy_class,
    CASE
        WHEN power > 100 AND accuracy >= 90 THEN 9
        WHEN power >= 80 AND accuracy >= 85 THEN 8
        WHEN power >= 70 AND accuracy >= 80 THEN 7
        WHEN power >= 60 AND accuracy >= 90 THEN 6
        WHEN is_status THEN 5
        WHEN power < 60 AND accuracy > 90 THEN 4
        WHEN power > 0 AND accuracy < 80 THEN 3
        WHEN power < 40 THEN 2
        ELSE 1
    END AS competitive_score,
    CASE
        WHEN lower(name) IN ('baxbel-spiral', 'belelm-spiral') THEN 'Signature'
        WHEN lower(name) IN ('baxbel-bloom', 'belelm-bloom') THEN 'Very Rare'
        WHEN lower(name) IN ('baxbel-veil', 'bruhal-veil') THEN 'Rare'
        WHEN lower(name) IN ('baxbel-hum', 'belelm-hum') THEN 'Uncommon'
        WHEN lower(name) IN ('baxbel-jab', 'baxbel-lash', 'belelm-lash') THEN 'Common'
        WHEN is_status THEN 'Status'
        ELSE 'Standard'
    END AS rarity
FROM typed
