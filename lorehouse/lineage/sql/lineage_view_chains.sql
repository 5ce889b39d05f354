-- needs: lineage_paths
SELECT parent_id, child_id, count(*) AS chain_count, max(distance) AS longest_chain
FROM lineage_paths
JOIN active_nodes ON unique_id = child_id
WHERE is_view_chain AND distance >= 5 AND resource_type = 'model'
GROUP BY ALL
