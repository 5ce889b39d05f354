-- needs: latest_records
WITH texts AS (
    SELECT 'a' AS side, id, name, climate, population, surface_water
    FROM raw_planets
    UNION ALL
    SELECT 'b', id, record ->> 'name', record ->> 'climate', record ->> 'population', record ->> 'surface_water'
    FROM latest_records
    WHERE table_name = 'saga_planets'
),
typed AS (
    SELECT
        side,
        id,
        name,
        climate,
        try_cast(regexp_extract(population, '^\d{1,18}$') AS BIGINT) AS population,
        round(
            try_cast(regexp_extract(replace(surface_water, ',', ''), '^\d{1,18}(\.\d+)?$') AS DECIMAL(36, 18))
        )::BIGINT AS surface_water
    FROM texts
),
a AS (
    SELECT * EXCLUDE side
    FROM typed
    WHERE side = 'a'
),
b AS (
    SELECT * EXCLUDE side
    FROM typed
    WHERE side = 'b'
)
SELECT 'a_minus_b' AS which_diff, *
FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', *
FROM (FROM b EXCEPT FROM a)
