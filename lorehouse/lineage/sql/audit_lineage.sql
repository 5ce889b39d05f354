-- needs: direct_edges
SELECT 'root_model' AS rule_name, unique_id, NULL::BIGINT AS neighbour_count
FROM active_nodes
ANTI JOIN direct_edges ON child_id = unique_id
WHERE resource_type = 'model' AND NOT starts_with(unique_id, 'model.shared.')
UNION ALL
SELECT 'unused_source', unique_id, NULL
FROM active_nodes
ANTI JOIN direct_edges ON parent_id = unique_id
WHERE resource_type = 'source'
UNION ALL
SELECT 'source_fanout', parent_id, count(*)
FROM direct_edges
WHERE parent_type = 'source' AND child_type = 'model'
GROUP BY parent_id
HAVING count(*) > 1
UNION ALL
SELECT 'multiple_sources_joined', child_id, count(*)
FROM direct_edges
WHERE parent_type = 'source'
GROUP BY child_id
HAVING count(*) > 1
UNION ALL
SELECT 'too_many_joins', child_id, count(*)
FROM direct_edges
WHERE child_type = 'model'
GROUP BY child_id
HAVING count(*) >= 7
UNION ALL
SELECT 'direct_join_to_source', child_id, NULL
FROM direct_edges
WHERE child_type = 'model'
GROUP BY child_id
HAVING bool_or(parent_type = 'model') AND bool_or(parent_type = 'source')
UNION ALL
SELECT 'undocumented', unique_id, NULL
FROM active_nodes
WHERE resource_type IN ('model', 'source') AND NOT is_described AND NOT contains(unique_id, '.tmp')
UNION ALL
SELECT 'source_without_freshness', unique_id, NULL
FROM active_nodes
WHERE resource_type = 'source' AND has_freshness IS NOT true
