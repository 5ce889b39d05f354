-- needs: stage_people, typed_planets, film_links
SELECT
    people_id,
    film_id,
    md5(people_id::VARCHAR) AS character_key,
    name AS character_name,
    height AS height_cm,
    mass AS mass_kg,
    gender,
    hair_color,
    eye_color,
    planet_id,
    md5(planet_id::VARCHAR) AS planet_key,
    planet_name,
    climate,
    terrain,
    population,
    md5(film_id::VARCHAR) AS film_key,
    title AS film_title,
    episode_id,
    director,
    release_date
FROM stage_people
LEFT JOIN typed_planets ON planet_id = homeworld_id
LEFT JOIN film_links ON link_type = 'character' AND entity_id = people_id
