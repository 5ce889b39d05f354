SELECT url, max(fetched_at) AS most_recent, TIMESTAMPTZ '2025-03-21 00:00:00+00' AS threshold
FROM api_responses
WHERE http_status = 200
GROUP BY url
HAVING most_recent < threshold
