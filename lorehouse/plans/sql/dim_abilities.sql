-- needs: ability_entries
SELECT
    ability_name,
    md5(ability_name) AS ability_key,
    row_number() OVER (ORDER BY ability_name) AS ability_id,
    use_count,
    percent_rank() OVER (ORDER BY use_count) AS usage_percentile,
    CASE
        WHEN usage_percentile < 0.2 THEN 'Very Common'
        WHEN usage_percentile < 0.4 THEN 'Common'
        WHEN usage_percentile < 0.6 THEN 'Uncommon'
        WHEN usage_percentile < 0.8 THEN 'Rare'
        WHEN usage_percentile < 0.95 THEN 'Very Rare'
        ELSE 'Ultra Rare'
    END AS rarity
FROM (SELECT lower(ability_name) AS ability_name, count(*) AS use_count FROM ability_entries GROUP BY 1)
