-- needs: ranked_appearances
SELECT
    film_id,
    entity_id AS planet_id,
    md5(film_id || '-' || entity_id) AS film_planet_key,
    chronological_number,
    release_number,
    100 * own_films / all_films AS saga_percentage,
    CASE
        WHEN regexp_matches(climate, '(?i)arid|desert') OR regexp_matches(terrain, '(?i)desert') THEN 'Desert'
        WHEN regexp_matches(climate, '(?i)frozen|ice|frigid') THEN 'Ice'
        WHEN regexp_matches(terrain, '(?i)forest|jungle|rain') THEN 'Forest'
        WHEN regexp_matches(terrain, '(?i)city|urban') THEN 'Urban'
        WHEN regexp_matches(concat_ws(' ', climate, terrain), '(?i)swamp') THEN 'Swamp'
        WHEN regexp_matches(climate, '(?i)toxic') OR regexp_matches(terrain, '(?i)lava|volcanic')
            THEN 'Hostile Environment'
        ELSE 'Mixed'
    END || ' Scene' AS scene_type
FROM ranked_appearances
JOIN raw_planets ON id = entity_id
WHERE link_type = 'planet'
