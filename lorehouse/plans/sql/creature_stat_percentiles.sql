-- needs: typed_creatures
SELECT
    creature_id,
    base_stat_hp,
    total_base_stats,
    percent_rank() OVER (ORDER BY base_stat_hp) AS hp_percentile,
    percent_rank() OVER (ORDER BY total_base_stats) AS total_percentile,
    if(
        is_legendary OR is_mythical, 3, 1 + (total_base_stats >= 350)::INT + (total_base_stats >= 470)::INT
    ) AS evolution_level
FROM typed_creatures
WHERE total_base_stats IS NOT NULL
