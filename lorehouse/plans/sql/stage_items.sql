-- needs: load_items_evolving
WITH standing AS (
    SELECT *
    FROM landed_records
    WHERE table_name = 'creatures_items' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, pull_no ORDER BY response_id) = 1
),
attributes AS (
    SELECT id, arg_max(json_extract_string(record, '$.attributes[*].name'), pull_no) AS names
    FROM standing
    WHERE pull_no IN (SELECT pull_no FROM standing WHERE json_exists(record, '$.attributes'))
    GROUP BY id
)
SELECT
    id AS item_id,
    name AS item_name,
    try_cast(regexp_extract(cost, '^\d{1,18}$') AS BIGINT) AS cost,
    try_cast(regexp_extract(fling_power, '^\d{1,18}$') AS BIGINT) AS fling_power,
    rarity,
    try_cast(regexp_extract(shop, '^\d{1,18}$') AS BIGINT) AS shop_id,
    category_name,
    coalesce(list_sort(list_distinct(names)), []) AS attribute_names
FROM load_items_evolving
LEFT JOIN attributes USING (id)
