SELECT
    id AS card_id,
    code,
    title,
    type_code,
    faction_code,
    side_code,
    pack_code,
    keywords,
    card_text,
    uniqueness,
    try_cast(
        regexp_extract(
            COLUMNS(['cost', 'strength', 'advancement_cost', 'agenda_points', 'faction_cost']), '^\d{1,18}$'
        ) AS BIGINT
    )
FROM raw_cards
WHERE code IS NOT NULL
