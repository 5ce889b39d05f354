-- needs: audit_lineage, lineage_model_gaps, lineage_misplaced_files, lineage_edge_violations, lineage_fanout
-- needs: lineage_duplicate_sources, lineage_hard_coded_references, lineage_rejoins, lineage_view_chains
WITH found AS (
    SELECT rule_name, unique_id
    FROM audit_lineage
    UNION
    SELECT rule_name, unique_id
    FROM lineage_model_gaps
    UNION
    SELECT rule_name, unique_id
    FROM lineage_misplaced_files
    UNION
    SELECT rule_name, child_id
    FROM lineage_edge_violations
    UNION
    SELECT 'duplicate_source', unnest(string_split(source_ids, ', '))
    FROM lineage_duplicate_sources
    UNION
    SELECT 'hard_coded_reference', unique_id
    FROM lineage_hard_coded_references
    UNION
    SELECT 'leaf_fanout', parent_id
    FROM lineage_fanout
    UNION
    SELECT 'rejoined_parent', child_id
    FROM lineage_rejoins
    UNION
    SELECT 'long_view_chain', child_id
    FROM lineage_view_chains
)
SELECT package_name, rule_name, count(*) AS node_count
FROM found
JOIN active_nodes USING (unique_id)
GROUP BY ALL
