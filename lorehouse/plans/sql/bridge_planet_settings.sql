-- needs: ranked_appearances
SELECT
    film_id,
    entity_id AS planet_id,
    title AS film_title,
    p.name AS planet_name,
    chronological_number = 1 AS is_first_chronological,
    release_number = 1 AS is_first_release,
    if(entity_id BETWEEN 1 AND 13, 'Major Setting', 'Minor Setting') AS planet_significance
FROM ranked_appearances
JOIN raw_planets p ON id = entity_id
WHERE link_type = 'planet'
