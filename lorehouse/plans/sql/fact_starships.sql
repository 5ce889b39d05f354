-- needs: entity_films
SELECT
    craft_id AS starship_id,
    md5(craft_id::VARCHAR) AS starship_key,
    craft_name AS starship_name,
    manufacturer,
    craft_class AS starship_class,
    cost_in_credits AS cost_credits,
    length_m,
    hyperdrive_rating AS hyperdrive,
    mglt,
    max_speed,
    coalesce(linked_films, 0) AS film_count,
    coalesce(titles, 'None') AS film_appearances
FROM typed_craft
LEFT JOIN entity_films ON link_type = kind AND entity_id = craft_id
WHERE kind = 'starship'
