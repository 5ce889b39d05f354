SELECT hour_start, count(landed_at) AS deliveries
FROM range(TIMESTAMP '2025-02-25', TIMESTAMP '2025-04-08', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN api_responses ON date_trunc('hour', make_timestamp(epoch_us(landed_at))) = hour_start
GROUP BY hour_start
