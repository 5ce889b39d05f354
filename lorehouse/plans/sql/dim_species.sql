-- needs: typed_species, species_members, entity_films
WITH met AS (
    SELECT s.entity_id AS species_id, count(DISTINCT c.entity_id) AS costars
    FROM film_links s
    JOIN film_links c USING (film_id)
    WHERE s.link_type = 'species' AND c.link_type = 'character'
    GROUP BY ALL
),
members AS (
    SELECT species_id, count(*) AS members
    FROM species_members
    JOIN raw_people ON id = character_id
    GROUP BY ALL
)
SELECT
    species_id,
    md5(species_id::VARCHAR) AS species_key,
    species_name,
    md5(coalesce(homeworld::VARCHAR, '_surrogate_key_null_')) AS homeworld_key,
    coalesce(members.members, 0) AS member_count,
    coalesce(linked_films, 0) AS film_count,
    coalesce(costars, 0) AS costar_count,
    CASE
        WHEN average_height > 200 THEN 'Tall'
        WHEN average_height >= 150 THEN 'Medium'
        WHEN average_height > 0 THEN 'Short'
        ELSE 'Unknown'
    END AS size_class,
    CASE
        WHEN average_lifespan > 500 THEN 'Very Long-Lived'
        WHEN average_lifespan > 150 THEN 'Long-Lived'
        WHEN average_lifespan > 70 THEN 'Standard'
        WHEN average_lifespan > 0 THEN 'Short-Lived'
        ELSE 'Unknown'
    END AS longevity_class,
    ['Minor', 'Featured', 'Significant', 'Major'][least(film_count, 3) + 1] AS narrative_importance
FROM typed_species
LEFT JOIN met USING (species_id)
LEFT JOIN members USING (species_id)
LEFT JOIN entity_films ON link_type = 'species' AND entity_id = species_id
