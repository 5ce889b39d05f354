-- needs: latest_records
SELECT table_name, id, pull_no, response_id, pulls_seen
FROM latest_records
JOIN (
    SELECT table_name, id, count(DISTINCT pull_no) AS pulls_seen
    FROM landed_records
    GROUP BY ALL
) USING (table_name, id)
