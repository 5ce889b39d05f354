-- needs: typed_planets, stage_people, entity_films
SELECT
    planet_id,
    md5(planet_id::VARCHAR) AS planet_key,
    planet_name,
    (SELECT count(*) FROM stage_people WHERE homeworld_id = planet_id) AS character_count,
    coalesce(linked_films, 0) AS film_count,
    coalesce(titles, 'None') AS film_appearances,
    nullif(population, 0) / (3.14159::DOUBLE * nullif(diameter, 0) ^ 2) AS population_density,
    CASE
        WHEN diameter > 15000 THEN 'Very Large'
        WHEN diameter > 10000 THEN 'Large'
        WHEN diameter > 5000 THEN 'Medium'
        WHEN diameter > 0 THEN 'Small'
        ELSE 'Unknown'
    END AS size_class,
    CASE
        WHEN regexp_matches(climate, '(?i)temperate') THEN 'Temperate'
        WHEN regexp_matches(climate, '(?i)tropical') THEN 'Tropical'
        WHEN regexp_matches(climate, '(?i)arid|desert') THEN 'Arid'
        WHEN regexp_matches(climate, '(?i)frozen|ice|frigid') THEN 'Frozen'
        WHEN regexp_matches(climate, '(?i)humid|moist') THEN 'Humid'
        WHEN regexp_matches(climate, '(?i)murky|swamp') THEN 'Swampy'
        ELSE 'Other'
    END AS climate_class,
    CASE
        WHEN climate_class = 'Temperate' AND surface_water > 0 THEN 'High'
        WHEN NOT regexp_matches(climate, '(?i)frozen|arid') THEN 'Medium'
        ELSE 'Low'
    END AS habitability
FROM typed_planets
LEFT JOIN entity_films ON link_type = 'planet' AND entity_id = planet_id
