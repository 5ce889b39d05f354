-- needs: lineage_paths
SELECT
    'source_folder' AS rule_name,
    unique_id,
    'models/staging/' || source_name || '/' || file_name AS suggested_path
FROM active_nodes
WHERE resource_type = 'source' AND NOT contains(directory_path, source_name)
UNION
SELECT 'staging_folder', m.unique_id, 'models/staging/' || s.source_name || '/' || m.file_name
FROM lineage_paths
JOIN active_nodes s ON s.unique_id = parent_id
JOIN active_nodes m ON m.unique_id = child_id
WHERE s.resource_type = 'source' AND m.layer = 'staging' AND NOT contains(m.directory_path, s.source_name)
UNION
SELECT 'layer_folder', unique_id, 'models/.../' || nullif(layer, 'other') || '/.../' || file_name
FROM active_nodes
WHERE folder_layer <> layer
UNION
SELECT 'test_folder', t.unique_id, m.directory_path
FROM active_nodes t
JOIN active_nodes m ON m.unique_id = t.subject_id
WHERE t.test_kind IS NOT NULL AND m.resource_type = 'model' AND t.directory_path <> m.directory_path
