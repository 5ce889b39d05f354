-- needs: direct_edges
SELECT parent_id, count(*) AS leaf_count, string_agg(child_id, ', ' ORDER BY child_id) AS leaf_children
FROM direct_edges
WHERE child_type = 'model' AND child_id NOT IN (SELECT parent_id FROM direct_edges)
GROUP BY parent_id
HAVING leaf_count >= 3
