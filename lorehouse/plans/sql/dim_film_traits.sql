-- needs: typed_films
SELECT
    film_id,
    title AS film_title,
    episode_id,
    director,
    producer,
    release_date,
    CASE
        WHEN episode_id BETWEEN 1 AND 3 THEN 'Republic Era'
        WHEN episode_id BETWEEN 4 AND 6 THEN 'Imperial Era'
        WHEN episode_id BETWEEN 7 AND 9 THEN 'New Republic Era'
        ELSE 'Various'
    END AS era,
    CASE
        WHEN episode_id BETWEEN 1 AND 3 THEN 'Main Saga'
        WHEN episode_id BETWEEN 4 AND 6 THEN 'Foundational'
        WHEN episode_id BETWEEN 7 AND 9 THEN 'Main Saga'
        ELSE 'Extended Universe'
    END AS film_importance,
    opening_crawl
FROM typed_films
