-- needs: reachable_pairs
WITH RECURSIVE blocked AS (
    SELECT descendant AS node
    FROM reachable_pairs
    WHERE ancestor IN (SELECT ancestor FROM reachable_pairs WHERE ancestor = descendant)
),
depths(node, depth) AS (
    SELECT unique_id, 0
    FROM active_nodes
    WHERE unique_id NOT IN (FROM blocked)
    UNION
    SELECT child_id, depth + 1
    FROM depths
    JOIN direct_edges ON parent_id = node
    WHERE child_id NOT IN (FROM blocked)
)
SELECT unique_id, max(depth) AS build_level, build_level IS NULL AS is_blocked
FROM active_nodes
LEFT JOIN depths ON node = unique_id
WHERE resource_type <> 'test'
GROUP BY unique_id
