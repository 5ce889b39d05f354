SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    api_source,
    endpoint,
    count(*) AS responses,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late,
    max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY ALL
