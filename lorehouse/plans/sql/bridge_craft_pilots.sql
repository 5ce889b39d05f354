-- needs: listed_pilots, stage_people, film_links
WITH film_sets AS (
    SELECT link_type, entity_id, list(film_id) AS ids
    FROM film_links
    GROUP BY ALL
)
SELECT
    craft_id,
    pilot_id,
    kind,
    md5(craft_id || '-' || pilot_id) AS craft_pilot_key,
    p.name AS pilot_name,
    w.name AS homeworld_name,
    coalesce(len(pf.ids), 0) AS pilot_film_count,
    coalesce(len(cf.ids), 0) AS craft_film_count,
    coalesce(len(list_intersect(pf.ids, cf.ids)), 0) AS shared_film_count,
    count(*) OVER flown AS craft_piloted,
    count(DISTINCT craft_class) OVER flown AS class_versatility,
    craft_piloted = 1 AS is_signature_craft
FROM listed_pilots
JOIN stage_people p ON p.people_id = pilot_id
LEFT JOIN raw_planets w ON w.id = p.homeworld_id
LEFT JOIN film_sets pf ON pf.link_type = 'character' AND pf.entity_id = pilot_id
LEFT JOIN film_sets cf ON cf.link_type = kind AND cf.entity_id = craft_id
WINDOW flown AS (PARTITION BY pilot_id, kind)
