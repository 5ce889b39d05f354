WITH sequences(check_name, row_id, group_value, current_value) AS (
    SELECT 'people_id', id, NULL, id
    FROM raw_people
    UNION ALL
    SELECT 'pack_position', id, pack_code, try_cast(regexp_extract(pack_position, '^\d{1,18}$') AS BIGINT)
    FROM raw_cards
)
SELECT
    *,
    lag(current_value) OVER (
        PARTITION BY check_name, group_value ORDER BY current_value, row_id
    ) AS previous_value
FROM sequences
WHERE current_value IS NOT NULL
QUALIFY current_value <> previous_value + 1
