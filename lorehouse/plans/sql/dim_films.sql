-- needs: film_links
SELECT
    film_id,
    md5(film_id::VARCHAR) AS film_key,
    f.title AS film_title,
    f.episode_id,
    year(f.release_date)::INT AS release_year,
    count(*) FILTER (link_type = 'character') AS character_count,
    count(*) FILTER (link_type = 'planet') AS planet_count,
    count(*) FILTER (link_type = 'species') AS species_count,
    count(*) FILTER (link_type = 'starship') AS starship_count,
    count(*) FILTER (link_type = 'vehicle') AS vehicle_count,
    count(link_type) AS total_entity_count,
    CASE
        WHEN f.episode_id BETWEEN 1 AND 3 THEN 'Prequel Trilogy'
        WHEN f.episode_id BETWEEN 4 AND 6 THEN 'Original Trilogy'
        WHEN f.episode_id BETWEEN 7 AND 9 THEN 'Sequel Trilogy'
        ELSE 'Anthology Films'
    END AS film_saga,
    CASE
        WHEN character_count > 25 THEN 'Large'
        WHEN character_count > 10 THEN 'Medium'
        ELSE 'Small'
    END || ' Cast' AS cast_size_category
FROM typed_films f
LEFT JOIN film_links USING (film_id)
GROUP BY film_id, f.title, f.episode_id, f.release_date
