-- needs: dim_saga_characters, typed_creatures
SELECT
    'saga' AS universe,
    people_id AS entity_id,
    character_name AS entity_name,
    'character' AS entity_type,
    gender,
    10 * height_cm::HUGEINT AS height_tenths,
    10 * mass_kg::HUGEINT AS weight_tenths,
    homeworld_name AS origin_location,
    NULL AS species,
    film_appearances AS appears_in
FROM dim_saga_characters
UNION ALL
SELECT
    'creatures',
    creature_id,
    creature_name,
    'creature',
    NULL,
    100 * height::HUGEINT,
    weight,
    NULL,
    primary_type,
    NULL
FROM typed_creatures
