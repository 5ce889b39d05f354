-- needs: tested_models
WITH keyed AS (
    SELECT subject_id AS unique_id
    FROM active_nodes
    WHERE test_kind = 'unique_combination_of_columns'
    UNION
    SELECT subject_id
    FROM active_nodes u
    JOIN active_nodes n USING (subject_id, column_name)
    WHERE u.test_kind = 'unique' AND n.test_kind = 'not_null' AND column_name <> ''
)
SELECT 'missing_key_test' AS rule_name, unique_id, test_count
FROM tested_models
ANTI JOIN keyed USING (unique_id)
UNION ALL
SELECT 'bad_prefix', unique_id, test_count
FROM tested_models
WHERE NOT regexp_matches(name, '^(base|stg|int|fct|dim|rpt)_')
UNION ALL
SELECT 'public_without_contract', unique_id, test_count
FROM tested_models
WHERE access_level = 'public' AND is_contract_enforced IS NOT true
UNION ALL
SELECT 'public_undocumented', unique_id, test_count
FROM tested_models
WHERE access_level = 'public'
    AND (is_described AND list_bool_and([coalesce(c.description, '') <> '' FOR c IN column_docs])) IS NOT true
