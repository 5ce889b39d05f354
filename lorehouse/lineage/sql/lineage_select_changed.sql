-- needs: reachable_pairs
WITH nodes AS (
    SELECT
        unique_id,
        depends_on,
        resource_type = 'test' AS is_test,
        starts_with(file_path, 'seeds/') OR starts_with(file_path, 'models/intermediate/') AS touched
    FROM active_nodes
),
listed AS (
    SELECT unique_id AS reader, unnest(depends_on) AS parent
    FROM nodes
),
rebuilt AS (
    SELECT unique_id, min(distance) AS distance
    FROM (
        SELECT unique_id, 0 AS distance FROM nodes WHERE touched AND NOT is_test
        UNION ALL
        SELECT descendant, distance FROM reachable_pairs JOIN nodes ON unique_id = ancestor WHERE touched
    )
    GROUP BY unique_id
),
selected AS (
    SELECT unique_id, if(distance = 0, 'changed', 'downstream') AS reason, distance
    FROM rebuilt
    UNION ALL
    SELECT unique_id, 'test', NULL
    FROM nodes
    WHERE is_test AND (touched OR unique_id IN (SELECT reader FROM listed JOIN rebuilt r ON r.unique_id = parent))
)
FROM selected
UNION ALL
SELECT unique_id, 'reused', NULL
FROM nodes
ANTI JOIN selected USING (unique_id)
WHERE NOT is_test AND unique_id IN (SELECT parent FROM listed JOIN selected s ON s.unique_id = reader)
