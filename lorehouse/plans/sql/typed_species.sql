SELECT
    id AS species_id,
    name AS species_name,
    classification,
    designation,
    spoken_language,
    try_cast(
        regexp_extract(COLUMNS(['homeworld', 'average_height', 'average_lifespan']), '^\d{1,18}$') AS BIGINT
    )
FROM raw_species
