-- needs: sized_entities
SELECT
    universe,
    entity_id,
    md5(entity_id::VARCHAR) AS entity_key,
    entity_name,
    entity_type,
    gender,
    height_tenths / 10 AS height_cm,
    weight_tenths / 10 AS weight_kg,
    origin_location,
    species,
    appears_in,
    coalesce(
        ['Short', 'Medium', 'Tall'][1 + (height_cm >= 100)::INT + (height_cm > 200)::INT], 'Unknown'
    ) AS height_category,
    coalesce(
        ['Light', 'Medium', 'Heavy'][1 + (weight_kg >= 50)::INT + (weight_kg > 100)::INT], 'Unknown'
    ) AS weight_category
FROM sized_entities
