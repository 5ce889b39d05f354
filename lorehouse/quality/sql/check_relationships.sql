-- needs: stage_people, typed_films
WITH cast_ids AS (
    SELECT DISTINCT film_id, try_cast(regexp_extract(member, '^\d{1,18}$') AS BIGINT) AS id
    FROM (SELECT film_id, unnest(characters) ->> '$' AS member FROM typed_films)
)
SELECT 'homeworld' AS check_name, people_id AS row_id, homeworld_id::VARCHAR AS missing_value
FROM stage_people
ANTI JOIN raw_planets ON id = homeworld_id
WHERE homeworld_id IS NOT NULL
UNION ALL
SELECT 'film_character', film_id, id::VARCHAR
FROM cast_ids
ANTI JOIN raw_people USING (id)
WHERE id IS NOT NULL
UNION ALL
SELECT 'released_pack', c.id, pack_code
FROM raw_cards c
ANTI JOIN raw_packs p ON p.code = pack_code AND date_release IS NOT NULL
WHERE c.code IS NOT NULL AND pack_code IS NOT NULL
