-- needs: direct_edges
WITH RECURSIVE walks(visited, through_views) AS (
    SELECT [unique_id], true
    FROM active_nodes
    WHERE resource_type <> 'test'
    UNION ALL
    SELECT
        list_append(visited, child_id),
        through_views AND coalesce(materialization IN ('view', 'ephemeral'), false)
    FROM walks
    JOIN direct_edges ON parent_id = visited[-1]
    JOIN active_nodes ON unique_id = parent_id
    WHERE len(visited) < 9 AND NOT list_contains(visited, child_id)
)
SELECT
    array_to_string(visited, ' > ') AS path,
    visited[1] AS parent_id,
    visited[-1] AS child_id,
    (len(visited) - 1)::INT AS distance,
    if(distance > 0, through_views, NULL) AS is_view_chain
FROM walks
