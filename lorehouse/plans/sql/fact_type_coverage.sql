-- needs: fact_type_matchups
WITH counted AS (
    SELECT
        attacker_type,
        defender_type,
        effectiveness,
        (
            SELECT count(*)
            FROM typed_creatures
            WHERE attacker_type IN (primary_type, secondary_type)
        ) AS attacker_creatures,
        (
            SELECT count(*)
            FROM typed_creatures
            WHERE defender_type IN (primary_type, secondary_type)
        ) AS defender_creatures
    FROM fact_type_matchups
)
SELECT
    *,
    if(effectiveness = 2, 2 * defender_creatures, 0)::DOUBLE AS coverage_value,
    CASE effectiveness WHEN 2 THEN 'Moderate' WHEN 0 THEN 'Situational' ELSE 'Low' END AS competitive_relevance
FROM counted
