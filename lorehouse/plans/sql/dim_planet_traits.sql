-- needs: typed_planets, entity_films
SELECT
    planet_id,
    planet_name,
    climate,
    terrain,
    gravity,
    surface_water,
    rotation_period,
    orbital_period,
    diameter,
    population,
    CASE
        WHEN terrain ILIKE '%mountain%' THEN 'Mountainous'
        WHEN terrain ILIKE '%jungle%' THEN 'Jungle'
        WHEN terrain ILIKE '%desert%' THEN 'Desert'
        WHEN terrain ILIKE '%forest%' THEN 'Forested'
        WHEN regexp_matches(terrain, '(?i)ocean|sea') THEN 'Oceanic'
        WHEN terrain ILIKE '%swamp%' THEN 'Swamp'
        WHEN regexp_matches(terrain, '(?i)city|urban') THEN 'Urban'
        ELSE 'Mixed'
    END AS terrain_class,
    planet_id IN (2, 9, 10) AS is_core_world,
    if(planet_id IN (1, 4, 5, 7, 8, 9), 'Major Setting', 'Minor Setting') AS setting,
    setting = 'Major Setting' OR coalesce(linked_films, 0) >= 3 AS is_notable,
    [
        'Minor', 'Featured', 'Significant', 'Major'
    ][least(coalesce(linked_films, 0), 3) + 1] AS narrative_importance
FROM typed_planets
LEFT JOIN entity_films ON link_type = 'planet' AND entity_id = planet_id
