-- needs: obt_all_universes
WITH measured AS (
    SELECT
        universe,
        unnest(['height', 'weight']) AS measure,
        unnest([height_category, weight_category]) AS category,
        unnest([height_tenths, weight_tenths]) AS tenths
    FROM obt_all_universes
    JOIN sized_entities USING (universe, entity_id)
)
SELECT
    universe,
    measure,
    category,
    CASE WHEN category IN ('Tall', 'Heavy') THEN 1 WHEN category = 'Medium' THEN 2 ELSE 3 END AS category_order,
    count(*) AS entity_count,
    (2 * sum(tenths) + count(*)) // (2 * count(*)) / 10 AS avg_value,
    min(tenths) / 10 AS min_value,
    max(tenths) / 10 AS max_value
FROM measured
WHERE tenths IS NOT NULL
GROUP BY ALL
