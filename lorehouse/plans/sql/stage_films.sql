-- needs: typed_films
SELECT
    film_id,
    title,
    episode_id,
    release_date,
    created_at,
    len(characters) AS character_count,
    len(planets) AS planet_count,
    len(starships) AS starship_count,
    len(vehicles) AS vehicle_count,
    len(species) AS species_count,
    CASE
        WHEN episode_id BETWEEN 1 AND 3 THEN 'Prequel Trilogy'
        WHEN episode_id BETWEEN 4 AND 6 THEN 'Original Trilogy'
        WHEN episode_id BETWEEN 7 AND 9 THEN 'Sequel Trilogy'
        ELSE 'Anthology'
    END AS trilogy
FROM typed_films
