-- needs: landed_records
WITH once AS (
    SELECT response_id, kind, http_status, body, count(*) AS copies
    FROM api_responses
    GROUP BY ALL
),
counts AS (
    SELECT response_id, count(*) AS found, count(*) - count(id) AS unnumbered
    FROM landed_records
    GROUP BY ALL
)
SELECT
    response_id,
    copies,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN kind = 'listing' THEN 'listing'
        WHEN found IS NULL THEN 'no_records'
        ELSE 'ok'
    END AS outcome,
    coalesce(found, 0) AS record_count,
    coalesce(unnumbered, 0) AS without_numeric_id
FROM once
LEFT JOIN counts USING (response_id)
