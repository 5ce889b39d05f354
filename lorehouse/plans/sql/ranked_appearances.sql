-- needs: film_links
SELECT
    *,
    row_number() OVER (entity ORDER BY coalesce(episode_id, 999), film_id) AS chronological_number,
    row_number() OVER (entity ORDER BY release_date NULLS LAST, film_id) AS release_number,
    count(*) OVER entity AS own_films,
    (SELECT count(*) FROM raw_films) AS all_films
FROM film_links
WINDOW entity AS (PARTITION BY link_type, entity_id)
