-- needs: landed_records
WITH standing AS (
    SELECT *
    FROM landed_records
    WHERE table_name = 'creatures_items' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, pull_no ORDER BY response_id) = 1
),
pull_columns AS (
    SELECT DISTINCT pull_no, unnest(json_keys(record)) AS field
    FROM standing
),
cells AS (
    SELECT id, field, json_extract(record, '/' || field) AS cell
    FROM standing
    JOIN pull_columns USING (pull_no)
    QUALIFY row_number() OVER (PARTITION BY id, field ORDER BY pull_no DESC) = 1
)
SELECT
    id,
    max(cell ->> '$') FILTER (field = 'name') AS name,
    max(cell ->> '$') FILTER (field = 'cost') AS cost,
    max(cell ->> '$') FILTER (field = 'fling_power') AS fling_power,
    max(cell ->> '$') FILTER (field = 'rarity') AS rarity,
    max(
        CASE
            WHEN starts_with(cell ->> '$', 'https://creatures.example/api/')
                THEN split_part(rtrim(cell ->> '$', '/'), '/', -1)
            ELSE cell ->> '$'
        END
    ) FILTER (field = 'shop') AS shop,
    max(cell ->> 'name') FILTER (field = 'category') AS category_name,
    last_pull
FROM cells
JOIN (SELECT id, max(pull_no) AS last_pull FROM standing GROUP BY id) USING (id)
GROUP BY id, last_pull
