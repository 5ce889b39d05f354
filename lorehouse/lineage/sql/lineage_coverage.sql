-- needs: tested_models
WITH counted AS (
    SELECT
        coalesce(layer, 'all') AS layer,
        count(*) AS total_models,
        sum(test_count)::BIGINT AS total_tests,
        count(*) FILTER (test_count > 0) AS tested_models,
        count(*) FILTER (is_described) AS documented_models
    FROM tested_models
    GROUP BY ROLLUP (layer)
)
SELECT
    *,
    (20000 * tested_models + total_models) // (2 * total_models) / 100 AS test_coverage_pct,
    (20000 * documented_models + total_models) // (2 * total_models) / 100 AS documentation_coverage_pct,
    (20000 * total_tests + total_models) // (2 * total_models) / 10000 AS test_to_model_ratio
FROM counted
WHERE total_models > 0
