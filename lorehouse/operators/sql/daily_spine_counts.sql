WITH days AS (
    SELECT endpoint, unnest(generate_series(1, 42))::INT AS day_number
    FROM (SELECT DISTINCT endpoint FROM api_responses)
),
landed AS (
    SELECT endpoint, response_id, make_timestamp(epoch_us(landed_at))::DATE - DATE '2025-02-24' AS day_number
    FROM api_responses
)
SELECT
    DATE '2025-02-24' + days.day_number AS date_day,
    endpoint,
    days.day_number,
    count(response_id) AS deliveries,
    count(DISTINCT response_id) AS responses
FROM days
LEFT JOIN landed USING (endpoint, day_number)
GROUP BY ALL
