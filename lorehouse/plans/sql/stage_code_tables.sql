SELECT endpoint, id AS lookup_id, code, name AS lookup_name, side_code, is_mini, color, damage_relations
FROM raw_lookups
WHERE NOT (endpoint = 'factions' AND code IS NULL)
