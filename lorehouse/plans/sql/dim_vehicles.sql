-- needs: entity_films
SELECT
    craft_id AS vehicle_id,
    md5(craft_id::VARCHAR) AS vehicle_key,
    craft_name AS vehicle_name,
    coalesce(linked_films, 0) AS film_count,
    coalesce(titles, 'None') AS film_appearances,
    CASE
        WHEN craft_class ILIKE '%walker%' THEN 'Very Large'
        WHEN craft_class ILIKE '%transport%' THEN 'Large'
        WHEN craft_class NOT ILIKE '%speeder%' AND regexp_matches(craft_class, '(?i)bike|pod') THEN 'Small'
        ELSE 'Medium'
    END AS vehicle_size,
    CASE
        WHEN regexp_matches(craft_class, '(?i)combat|assault|walker|fighter') THEN 'Military'
        WHEN regexp_matches(craft_class, '(?i)transport|cargo') THEN 'Transport'
        WHEN craft_class ILIKE '%speeder%' THEN 'Civilian'
        ELSE 'Multipurpose'
    END AS vehicle_purpose,
    CASE vehicle_purpose
        WHEN 'Military' THEN CASE vehicle_size WHEN 'Very Large' THEN 8 WHEN 'Large' THEN 7 WHEN 'Medium' THEN 6 ELSE 5 END
        WHEN 'Transport' THEN 5
        ELSE 3
    END AS effectiveness_rating
FROM typed_craft
LEFT JOIN entity_films ON link_type = kind AND entity_id = craft_id
WHERE kind = 'vehicle'
