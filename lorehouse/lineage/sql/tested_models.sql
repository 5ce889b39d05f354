-- needs: active_nodes
SELECT *, (SELECT count(*) FROM active_nodes t WHERE t.subject_id = m.unique_id) AS test_count
FROM active_nodes m
WHERE resource_type = 'model'
