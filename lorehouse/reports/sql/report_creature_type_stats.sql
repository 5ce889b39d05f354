-- needs: typed_creatures
WITH points AS (
    SELECT
        primary_type,
        total_base_stats,
        nullif(total_base_stats, 0) AS avg_total_stats,
        nullif(COLUMNS('^(hp|attack|defense|special_attack|special_defense|speed)$'), 0) AS 'avg_\1'
    FROM typed_creatures
),
means AS (
    SELECT
        primary_type,
        count(*) AS creature_count,
        min(total_base_stats) AS min_total_stats,
        max(total_base_stats) AS max_total_stats,
        coalesce(
            (20 * sum(COLUMNS('^avg_')) + count(COLUMNS('^avg_'))) // (2 * count(COLUMNS('^avg_'))) / 10, 0
        )
    FROM points
    GROUP BY primary_type
)
SELECT
    primary_type, creature_count, avg_hp, avg_attack, avg_defense, avg_special_attack, avg_special_defense,
    avg_speed, avg_total_stats, min_total_stats, max_total_stats
FROM means
