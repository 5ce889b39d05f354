-- needs: typed_creatures
SELECT
    primary_type,
    count(*) AS creature_count,
    ((2 * sum(base_stat_hp) + count(base_stat_hp)) // (2 * count(base_stat_hp)))::DOUBLE AS avg_hp,
    (
        (2 * sum(total_base_stats) + count(total_base_stats)) // (2 * count(total_base_stats))
    )::DOUBLE AS avg_total_stats,
    min(total_base_stats) AS min_total_stats,
    max(total_base_stats) AS max_total_stats
FROM typed_creatures
GROUP BY ALL
