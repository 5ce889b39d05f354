-- needs: film_links
WITH roles AS (
    SELECT
        film_id,
        CASE
            WHEN id IN (1, 2, 3, 4, 5, 10, 11, 13) THEN 'major'
            WHEN birth_year IS NOT NULL THEN 'notable'
            ELSE 'minor'
        END AS part
    FROM film_links
    JOIN raw_people ON id = entity_id
    WHERE link_type = 'character'
)
SELECT
    film_id,
    title AS film_title,
    episode_id,
    count(part) AS character_count,
    count(*) FILTER (part = 'major') AS major_characters,
    count(*) FILTER (part = 'notable') AS notable_characters,
    count(*) FILTER (part = 'minor') AS minor_characters
FROM typed_films
LEFT JOIN roles USING (film_id)
GROUP BY ALL
