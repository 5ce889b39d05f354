WITH cards AS (
    SELECT
        *,
        try_cast(regexp_extract(agenda_points, '^\d{1,18}$') AS BIGINT) AS points,
        try_cast(regexp_extract(advancement_cost, '^\d{1,18}$') AS BIGINT) AS advancement
    FROM raw_cards
)
SELECT 'not_null' AS check_name, id AS card_id, title AS failing_value
FROM cards
WHERE title IS NULL
UNION ALL
SELECT 'not_empty', id, title
FROM cards
WHERE trim(title, ' ') = ''
UNION ALL
SELECT 'accepted_values', id, side_code
FROM cards
WHERE side_code NOT IN ('corp', 'runner')
UNION ALL
SELECT 'not_accepted_values', id, type_code
FROM cards
WHERE type_code = 'token'
UNION ALL
SELECT 'accepted_range', id, agenda_points
FROM cards
WHERE points > 3
UNION ALL
SELECT 'expression', id, agenda_points
FROM cards
WHERE points > advancement
