-- needs: direct_edges
WITH tested AS (
    SELECT
        parent_id,
        child_id,
        c.layer = 'staging' AND p.layer = 'staging' AS staging_on_staging,
        c.layer = 'staging' AND p.layer IN ('intermediate', 'marts') AS staging_on_downstream,
        c.layer IN ('intermediate', 'marts') AND parent_type = 'source' AS downstream_on_source,
        child_type = 'exposure'
            AND (
                parent_type = 'source'
                    OR parent_type = 'model' AND coalesce(p.materialization, '') NOT IN ('table', 'incremental')
            ) AS exposure_on_unstored,
        child_type = 'exposure'
            AND (parent_type <> 'model' OR p.access_level IS DISTINCT FROM 'public') AS exposure_on_private
    FROM direct_edges
    JOIN active_nodes p ON p.unique_id = parent_id
    JOIN active_nodes c ON c.unique_id = child_id
)
SELECT rule_name, parent_id, child_id
FROM tested UNPIVOT (broken FOR rule_name IN (COLUMNS('_on_')))
WHERE broken
