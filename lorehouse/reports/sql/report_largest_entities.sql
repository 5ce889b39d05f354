-- needs: obt_all_universes
SELECT
    (
        row_number() OVER (
            ORDER BY coalesce(height_cm, 0) DESC, coalesce(weight_kg, 0) DESC, universe, entity_id
        )
    )::INT AS place,
    universe,
    entity_id,
    entity_name,
    height_cm,
    weight_kg,
    species,
    origin_location
FROM obt_all_universes
WHERE coalesce(height_cm, weight_kg) IS NOT NULL
QUALIFY place <= 20
