SELECT
    id AS planet_id,
    name AS planet_name,
    climate,
    terrain,
    gravity,
    try_cast(
        regexp_extract(
            COLUMNS(['surface_water', 'rotation_period', 'orbital_period', 'diameter', 'population']),
            '^\d{1,18}$'
        ) AS BIGINT
    )
FROM raw_planets
