WITH cards AS (
    SELECT
        pack_code,
        try_cast(regexp_extract(COLUMNS(['agenda_points', 'memory_cost', 'cost']), '^\d{1,18}$') AS BIGINT)
    FROM raw_cards
)
SELECT 'at_least_one' AS check_name, pack_code, count(*) AS row_count, 0::DOUBLE AS observed
FROM cards
GROUP BY pack_code
HAVING count(agenda_points) = 0
UNION ALL
SELECT 'not_constant', pack_code, count(*), 1
FROM cards
GROUP BY pack_code
HAVING count(DISTINCT memory_cost) = 1
UNION ALL
SELECT 'not_null_proportion', pack_code, count(*), count(cost) / count(*)
FROM cards
GROUP BY pack_code
HAVING 10 * count(cost) < 7 * count(*)
