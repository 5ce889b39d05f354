-- needs: latest_records
SELECT
    id,
    nullif(record ->> 'code', '') AS code,
    nullif(record ->> 'title', '') AS title,
    nullif(record ->> 'type_code', '') AS type_code,
    nullif(record ->> 'cost', '') AS cost,
    nullif(record ->> 'uniqueness', '') AS uniqueness,
    nullif(record ->> 'text', '') AS card_text
FROM latest_records
WHERE table_name = 'cards_cards'
