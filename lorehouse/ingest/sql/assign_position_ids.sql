-- needs: landed_records
SELECT
    pull_no,
    row_number() OVER (PARTITION BY pull_no ORDER BY response_id, place) - 1 AS id,
    response_id,
    record ->> 'title' AS title
FROM landed_records
WHERE table_name = 'cards_rulings'
