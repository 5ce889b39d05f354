-- needs: species_members
SELECT
    id AS species_id,
    name AS species_name,
    classification,
    designation,
    skin_colors,
    hair_colors,
    eye_colors,
    spoken_language,
    try_cast(regexp_extract(average_lifespan, '^\d{1,18}$') AS BIGINT) AS average_lifespan,
    try_cast(regexp_extract(average_height, '^\d{1,18}$') AS BIGINT) AS average_height,
    list_sort(
        ARRAY(SELECT character_id FROM species_members m WHERE m.species_id = id AND character_id IS NOT NULL)
    ) AS member_ids,
    try_cast(regexp_extract(homeworld, '^\d{1,18}$') AS BIGINT) AS homeworld_id
FROM raw_species
