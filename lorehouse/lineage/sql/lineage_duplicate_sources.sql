-- needs: active_nodes
SELECT
    coalesce(database_name || '.', '') || schema_name || '.' || table_identifier AS source_location,
    count(*) AS source_count,
    string_agg(unique_id, ', ' ORDER BY unique_id) AS source_ids
FROM active_nodes
WHERE resource_type = 'source' AND source_location IS NOT NULL
GROUP BY source_location
HAVING source_count > 1
