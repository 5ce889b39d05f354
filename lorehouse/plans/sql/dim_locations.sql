-- needs: typed_planets
SELECT
    source_id,
    universe,
    md5(universe || '-' || source_id) AS location_key,
    location_name,
    location_type,
    population,
    diameter,
    climate,
    terrain
FROM (
    SELECT
        'pl_' || planet_id AS source_id,
        'saga' AS universe,
        planet_name AS location_name,
        'Planet' AS location_type,
        *
    FROM typed_planets
    UNION ALL BY NAME
    FROM (
        VALUES
            ('rg_1', 'creatures', 'Velmora', 'Region', 9000000),
            ('rg_2', 'creatures', 'Oskarn', 'Region', 6500000),
            ('rg_3', 'creatures', 'Thuvale', 'Region', 4200000),
            ('rg_4', 'creatures', 'Zorrith', 'Region', 3100000),
            ('ct_1', 'cards', 'Neovarra', 'Megacity', 420000000),
            ('ct_2', 'cards', 'Farlume', 'Colony', 2600000)
    ) AS places(source_id, universe, location_name, location_type, population)
)
