-- needs: landed_records
WITH named AS (
    SELECT table_name, pull_no, record, unnest(json_keys(record)) AS column_name
    FROM landed_records
),
typed AS (
    SELECT
        *,
        json_type(record, '/' || column_name) AS value_type,
        pull_no = min(pull_no) OVER (PARTITION BY table_name, column_name) AS in_first_pull
    FROM named
    WHERE column_name <> 'id'
)
SELECT
    table_name,
    column_name,
    CASE
        WHEN bool_or(in_first_pull AND value_type IN ('ARRAY', 'OBJECT')) THEN 'json'
        ELSE 'text'
    END AS column_type,
    min(pull_no) AS first_pull,
    max(pull_no) AS last_pull,
    column_type = 'text' AND bool_or(value_type IN ('ARRAY', 'OBJECT')) AS drifted,
    count(*) FILTER (value_type <> 'NULL') AS filled_count
FROM typed
GROUP BY table_name, column_name
