-- needs: typed_creatures
WITH entries AS (
    SELECT creature_id, unnest(abilities) AS entry, generate_subscripts(abilities, 1) AS place
    FROM typed_creatures
)
SELECT
    creature_id,
    place,
    entry ->> '$.ability.name' AS ability_name,
    CASE json_extract(entry, '$.is_hidden')::VARCHAR
        WHEN 'true' THEN true
        WHEN 'false' THEN false
    END AS is_hidden,
    try_cast(regexp_extract(json_extract_string(entry, 'slot'), '^\d{1,18}$') AS BIGINT) AS slot_number
FROM entries
WHERE ability_name IS NOT NULL
