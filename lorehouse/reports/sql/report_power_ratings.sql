-- needs: fact_power_ratings
SELECT
    universe,
    avg(normalized_power_score) AS avg_power_score,
    count(*) AS character_count,
    count(*) FILTER (has_special_abilities) AS with_special_abilities,
    character_count - with_special_abilities AS without_special_abilities
FROM fact_power_ratings
GROUP BY universe
