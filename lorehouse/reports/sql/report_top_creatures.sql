-- needs: typed_creatures
SELECT
    (row_number() OVER (ORDER BY total_base_stats DESC, creature_id))::INT AS place,
    creature_id,
    creature_name,
    primary_type,
    secondary_type,
    coalesce(COLUMNS(['hp', 'attack', 'defense', 'speed']), 0),
    total_base_stats AS total_stats
FROM typed_creatures
WHERE total_base_stats IS NOT NULL
QUALIFY place <= 20
