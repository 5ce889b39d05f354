-- needs: active_nodes
WITH buildable AS (
    FROM active_nodes
    WHERE resource_type <> 'test'
)
SELECT DISTINCT parent_id, child_id, p.resource_type AS parent_type, child_type
FROM (SELECT unnest(depends_on) AS parent_id, unique_id AS child_id, resource_type AS child_type FROM buildable)
JOIN buildable p ON p.unique_id = parent_id
WHERE parent_id <> child_id
