-- needs: reachable_pairs
SELECT
    descendant AS consumer_id,
    ancestor AS source_id,
    c.resource_type AS consumer_type,
    distance,
    s.has_freshness IS TRUE AS has_freshness
FROM reachable_pairs
JOIN active_nodes s ON s.unique_id = ancestor AND s.resource_type = 'source'
JOIN active_nodes c ON c.unique_id = descendant AND c.resource_type IN ('exposure', 'metric')
