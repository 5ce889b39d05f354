-- needs: film_links
SELECT
    link_type,
    entity_id,
    count(*) AS linked_films,
    string_agg(title, ', ' ORDER BY episode_id NULLS LAST, film_id) AS titles
FROM film_links
GROUP BY ALL
