-- needs: typed_films, typed_craft
WITH listed_by_films AS (
    SELECT film_id, 'character' AS link_type, unnest(characters) ->> '$' AS entity FROM typed_films
    UNION ALL
    SELECT film_id, 'planet', unnest(planets) ->> '$' FROM typed_films
    UNION ALL
    SELECT film_id, 'species', unnest(species) ->> '$' FROM typed_films
    UNION ALL
    SELECT film_id, 'starship', unnest(starships) ->> '$' FROM typed_films
    UNION ALL
    SELECT film_id, 'vehicle', unnest(vehicles) ->> '$' FROM typed_films
),
listed_by_craft AS (
    SELECT unnest(films) ->> '$' AS film, kind, craft_id
    FROM typed_craft
    WHERE kind IN ('starship', 'vehicle')
),
pairs AS (
    SELECT film_id, link_type, try_cast(regexp_extract(entity, '^\d{1,18}$') AS BIGINT) AS entity_id
    FROM listed_by_films
    UNION
    SELECT try_cast(regexp_extract(film, '^\d{1,18}$') AS BIGINT), kind, craft_id
    FROM listed_by_craft
),
entities AS (
    SELECT 'character' AS link_type, id AS entity_id, name AS entity_name
    FROM raw_people
    UNION ALL
    SELECT 'planet', id, name
    FROM raw_planets
    UNION ALL
    SELECT 'species', id, name
    FROM raw_species
    UNION ALL
    SELECT kind, id, name
    FROM raw_craft
    WHERE kind IN ('starship', 'vehicle')
)
SELECT film_id, link_type, entity_id, entity_name, title, episode_id, release_date, director
FROM pairs
JOIN entities USING (link_type, entity_id)
JOIN typed_films USING (film_id)
