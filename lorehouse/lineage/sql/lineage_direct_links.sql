-- needs: direct_edges
SELECT
    md5(parent_id || '-' || child_id) AS edge_key,
    parent_id,
    parent_type,
    p.layer AS parent_layer,
    child_id,
    child_type,
    c.layer AS child_layer
FROM direct_edges
JOIN active_nodes p ON p.unique_id = parent_id
JOIN active_nodes c ON c.unique_id = child_id
