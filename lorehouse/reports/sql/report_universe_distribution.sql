-- needs: sized_entities
SELECT
    universe,
    count(*) AS total_entities,
    (2 * sum(height_tenths) + count(height_tenths)) // (2 * count(height_tenths)) / 10 AS avg_height_cm,
    (2 * sum(weight_tenths) + count(weight_tenths)) // (2 * count(weight_tenths)) / 10 AS avg_weight_kg,
    count(gender) AS with_gender,
    count(species) AS with_species,
    count(origin_location) AS with_origin
FROM sized_entities
GROUP BY ALL
