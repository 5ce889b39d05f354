-- needs: stage_people
SELECT
    id AS planet_id,
    people_id,
    md5(id || '-' || people_id) AS planet_character_key,
    w.name AS planet_name,
    p.name AS character_name
FROM stage_people p
JOIN raw_planets w ON id = homeworld_id
