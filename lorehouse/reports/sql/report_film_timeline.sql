-- needs: bridge_character_roles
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
    count(character_id) AS character_count,
    count(*) FILTER (film_significance = 'Crucial') AS crucial_characters,
    count(*) FILTER (film_significance = 'Significant') AS significant_characters,
    count(*) FILTER (film_significance = 'Important') AS important_characters,
    count(*) FILTER (alignment = 'Hero') AS heroes,
    count(*) FILTER (alignment = 'Villain') AS villains,
    count(*) FILTER (is_gifted) AS gifted,
    coalesce((2000 * gifted + character_count) // nullif(2 * character_count, 0) / 10, 0) AS gifted_percentage
FROM typed_films
LEFT JOIN bridge_character_roles USING (film_id)
GROUP BY film_id, title, episode_id, director, producer, release_date
