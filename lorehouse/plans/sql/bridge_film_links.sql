-- needs: film_links
SELECT
    film_id,
    link_type,
    entity_id,
    md5(film_id || '-' || entity_id) AS link_key,
    title AS film_title,
    entity_name,
    release_date
FROM film_links
