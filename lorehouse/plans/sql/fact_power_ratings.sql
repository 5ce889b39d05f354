-- needs: dim_characters
SELECT
    universe,
    raw_id,
    character_key,
    if(
        universe = 'cards',
        raw_id IN (SELECT id FROM raw_cards WHERE uniqueness IN ('true', 't', '1')),
        universe = 'creatures'
    ) AS has_special_abilities,
    3 AS normalized_power_score,
    'C-Tier' AS power_tier
FROM dim_characters
