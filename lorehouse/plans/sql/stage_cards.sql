SELECT
    id AS card_id,
    code AS card_code,
    title AS card_name,
    type_code,
    faction_code,
    side_code,
    pack_code,
    keywords,
    card_text,
    flavor,
    uniqueness,
    try_cast(regexp_extract(cost, '^\d{1,18}$') AS BIGINT) AS cost,
    try_cast(regexp_extract(strength, '^\d{1,18}$') AS BIGINT) AS strength,
    try_cast(regexp_extract(advancement_cost, '^\d{1,18}$') AS BIGINT) AS advancement_cost,
    try_cast(regexp_extract(agenda_points, '^\d{1,18}$') AS BIGINT) AS agenda_points,
    try_cast(regexp_extract(memory_cost, '^\d{1,18}$') AS BIGINT) AS memory_cost,
    try_cast(regexp_extract(trash_cost, '^\d{1,18}$') AS BIGINT) AS trash_cost,
    try_cast(regexp_extract(faction_cost, '^\d{1,18}$') AS BIGINT) AS faction_cost,
    try_cast(regexp_extract(pack_position, '^\d{1,18}$') AS BIGINT) AS pack_position,
    try_cast(regexp_extract(quantity, '^\d{1,18}$') AS BIGINT) AS quantity,
    try_cast(regexp_extract(deck_limit, '^\d{1,18}$') AS BIGINT) AS deck_limit,
    try_cast(regexp_extract(minimum_deck_size, '^\d{1,18}$') AS BIGINT) AS minimum_deck_size,
    try_cast(regexp_extract(influence_limit, '^\d{1,18}$') AS BIGINT) AS influence_limit,
    try_cast(regexp_extract(base_link, '^\d{1,18}$') AS BIGINT) AS base_link
FROM raw_cards
WHERE code IS NOT NULL
