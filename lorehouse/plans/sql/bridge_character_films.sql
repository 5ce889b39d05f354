-- needs: ranked_appearances
SELECT
    entity_id AS character_id,
    film_id,
    md5(entity_id || '-' || film_id) AS character_film_key,
    chronological_number,
    release_number,
    chronological_number = 1 AS is_first_chronological,
    release_number = 1 AS is_first_release,
    own_films AS character_film_count,
    (2000 * own_films + all_films) // (2 * all_films) / 10 AS saga_percentage
FROM ranked_appearances
WHERE link_type = 'character'
