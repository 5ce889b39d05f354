-- needs: stage_people, typed_films
SELECT
    'character_quality' AS check_name,
    people_id AS entity_id,
    'error' AS severity,
    CASE
        WHEN name IS NULL THEN 'Missing name'
        WHEN height IS NULL THEN 'Missing height'
        WHEN trim(name, ' ') = '' THEN 'Empty name'
        WHEN mass = 0 THEN 'Invalid mass'
        WHEN height = 0 THEN 'Invalid height'
    END AS finding
FROM stage_people
WHERE finding IS NOT NULL
UNION ALL
SELECT 'height_limit', people_id, 'error', 'Too tall'
FROM stage_people
WHERE height > 300
UNION ALL
SELECT 'film_freshness', first(film_id ORDER BY release_date DESC NULLS LAST, film_id), 'warn', 'Stale'
FROM typed_films
HAVING max(release_date) < DATE '2025-06-30'
