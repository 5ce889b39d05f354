SELECT
    universe,
    raw_id,
    character_source_id,
    md5(universe || '-' || character_source_id) AS character_key,
    character_name
FROM (
    SELECT 'saga', id, id::VARCHAR, name
    FROM raw_people
    UNION ALL
    SELECT 'creatures', id, id::VARCHAR, name
    FROM raw_creatures
    UNION ALL
    SELECT 'cards', id, code, title
    FROM raw_cards
    WHERE code IS NOT NULL AND type_code = 'identity'
) AS found(universe, raw_id, character_source_id, character_name)
