-- needs: active_nodes
WITH docs AS (
    SELECT unique_id, doc.name AS column_name, bool_or(coalesce(doc.description, '') <> '') AS described
    FROM (SELECT unique_id, unnest(column_docs) AS doc FROM active_nodes)
    GROUP BY ALL
),
tests AS (
    SELECT subject_id AS unique_id, column_name, list(test_kind) AS kinds
    FROM active_nodes
    WHERE resource_type = 'test'
    GROUP BY ALL
)
SELECT
    unique_id,
    column_name,
    coalesce(described, false) AS is_described,
    coalesce(len(kinds), 0) AS test_count,
    coalesce(list_has_all(kinds, ['unique', 'not_null']), false) AS is_tested_key
FROM docs
FULL JOIN tests USING (unique_id, column_name)
WHERE column_name <> '' AND unique_id IN (SELECT unique_id FROM active_nodes WHERE resource_type = 'model')
