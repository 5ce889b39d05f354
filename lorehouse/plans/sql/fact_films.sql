-- needs: film_links, stage_people
SELECT
    film_id,
    md5(film_id::VARCHAR) AS film_key,
    count(people_id) AS character_count,
    count(*) FILTER (gender = 'male') AS male_count,
    count(*) FILTER (gender = 'female') AS female_count,
    character_count - male_count - female_count AS other_count,
    coalesce(
        (2000 * female_count + character_count) // nullif(2 * character_count, 0) / 10, 0
    ) AS female_percentage,
    count(*) FILTER (link_type IN ('starship', 'vehicle')) AS craft_count,
    coalesce(
        (200 * craft_count + character_count) // nullif(2 * character_count, 0) / 100, 0
    ) AS craft_character_ratio
FROM typed_films
LEFT JOIN film_links USING (film_id)
LEFT JOIN stage_people ON people_id = if(link_type = 'character', entity_id, NULL)
GROUP BY film_id
