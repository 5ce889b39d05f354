-- needs: stage_people, entity_films
SELECT
    people_id,
    md5(people_id::VARCHAR) AS character_key,
    p.name AS character_name,
    height AS height_cm,
    mass AS mass_kg,
    gender,
    w.name AS homeworld_name,
    coalesce(linked_films, 0) AS film_count,
    coalesce(titles, 'None') AS film_appearances,
    if(linked_films >= 3 OR birth_year IS NOT NULL, 'Notable', 'Minor') AS importance_tier
FROM stage_people p
LEFT JOIN raw_planets w ON w.id = homeworld_id
LEFT JOIN entity_films ON link_type = 'character' AND entity_id = people_id
