-- needs: fact_type_matchups
WITH products AS (
    SELECT
        a.attacker_type,
        primary_type || '/' || secondary_type AS combination,
        a.effectiveness * b.effectiveness AS product,
        count(*) AS creatures
    FROM typed_creatures
    JOIN fact_type_matchups a ON a.defender_type = primary_type
    JOIN fact_type_matchups b ON b.defender_type = secondary_type AND b.attacker_type = a.attacker_type
    GROUP BY ALL
)
SELECT
    code AS attacker_type,
    count(*) FILTER (product = 0) AS immune_combos,
    count(*) FILTER (product = 0.25) AS double_resistant_combos,
    count(*) FILTER (product = 0.5) AS resistant_combos,
    count(*) FILTER (product = 2) AS weak_combos,
    count(*) FILTER (product = 4) AS double_weak_combos,
    first(combination ORDER BY product DESC, creatures DESC, combination) AS most_vulnerable,
    first(combination ORDER BY product, creatures DESC, combination) FILTER (product > 0) AS most_resistant
FROM linked_lookups
LEFT JOIN products ON attacker_type = code
WHERE endpoint = 'creature_types'
GROUP BY code
