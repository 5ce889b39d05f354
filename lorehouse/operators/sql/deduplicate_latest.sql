SELECT DISTINCT ON (url) url, response_id, pull_no, fetched_at, http_status, body
FROM api_responses
ORDER BY url, fetched_at DESC, response_id DESC
