SELECT unique_id, coalesce(raw_code, '') AS written, regexp_replace(written, '--[^\n]*', '', 'g') AS code
FROM lineage_nodes
WHERE is_enabled IS NOT false AND resource_type = 'model'
