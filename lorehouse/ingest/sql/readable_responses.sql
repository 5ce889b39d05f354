SELECT DISTINCT *, try_cast(body AS JSON) AS doc
FROM api_responses
WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
