-- needs: direct_edges
SELECT
    unique_id,
    CASE
        WHEN resource_type = 'source' THEN source_name || '.' || name
        WHEN model_version <> '' THEN name || '.v' || model_version
        ELSE name
    END AS resource_name,
    directory_path,
    file_name,
    prefix_layer,
    folder_layer,
    layer,
    (SELECT count(*) FROM direct_edges WHERE child_id = unique_id) AS parent_count,
    (SELECT count(*) FROM direct_edges WHERE parent_id = unique_id) AS child_count
FROM active_nodes
