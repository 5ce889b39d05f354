-- needs: listed_pilots
WITH crews AS (
    SELECT craft_id, count(*) AS pilots, string_agg(name, ', ' ORDER BY name) AS names
    FROM listed_pilots
    JOIN raw_people ON id = pilot_id
    GROUP BY craft_id
),
holds AS (
    SELECT
        id AS craft_id,
        kind,
        consumables,
        try_cast(regexp_extract(replace(cargo_capacity, ',', ''), '^\d{1,18}(\.\d+)?$') AS DECIMAL(36, 18)) AS kg,
        (kg >= 1000)::INT + (kg >= 1000000)::INT + (kg >= 1000000000)::INT AS unit,
        (200 * floor(kg)::HUGEINT + (1000 ^ unit)::BIGINT) // (2 * (1000 ^ unit)::BIGINT) AS hundredths
    FROM raw_craft
)
SELECT
    craft_id,
    kind,
    coalesce(pilots, 0) AS pilot_count,
    coalesce(names, 'None') AS pilot_names,
    if(consumables IN ('', 'none', 'unknown'), NULL, consumables) AS consumables,
    CASE
        WHEN kg IS NULL THEN 'unknown'
        WHEN unit = 0 THEN format('{:,} kg', round(kg)::BIGINT)
        ELSE format(
            '{:,}.{:02d} {} kg',
            (hundredths // 100)::BIGINT,
            (hundredths % 100)::INT,
            ['thousand', 'million', 'billion'][unit]
        )
    END AS cargo_formatted
FROM holds
LEFT JOIN crews USING (craft_id)
