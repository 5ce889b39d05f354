-- needs: reachable_pairs
SELECT
    n.unique_id,
    count(descendant) AS descendant_count,
    count(*) FILTER (d.resource_type = 'model') AS model_count,
    count(*) FILTER (d.resource_type = 'exposure') AS exposure_count,
    coalesce(max(distance), 0) AS farthest
FROM active_nodes n
LEFT JOIN reachable_pairs ON ancestor = n.unique_id AND descendant <> ancestor
LEFT JOIN active_nodes d ON d.unique_id = descendant
WHERE n.resource_type IN ('source', 'model')
GROUP BY n.unique_id
