-- needs: dim_factions
WITH styles(faction_code, style, tier) AS (
    VALUES
        ('orvex-combine', 'Trap Corp', 2),
        ('halcrest', 'Economy Corp', 1),
        ('myrlux', 'Tag Corp', 1),
        ('tevrix-holdings', 'Damage Corp', 2),
        ('sparkrats', 'Disruption Runner', 1),
        ('veilers', 'Economy Runner', 2),
        ('tinkerfolk', 'Rig-Builder Runner', 2)
)
SELECT
    faction_code,
    name AS faction_name,
    CASE side_code WHEN 'corp' THEN 'Corp' WHEN 'runner' THEN 'Runner' ELSE 'Unknown' END AS side_name,
    coalesce(is_mini, '') IN ('true', 't', '1') AS is_mini,
    coalesce(style, 'Specialized') AS play_style,
    'Tier ' || coalesce(tier, 3) AS meta_position,
    CASE
        WHEN code = 'orvex-combine' THEN 'Belmyr Orvcre'
        WHEN code = 'halcrest' THEN 'Cavorv Jorcav'
        WHEN code = 'sparkrats' THEN 'Creilm Zorwex'
        WHEN code = 'veilers' THEN 'Eskorv Ilmpra'
        WHEN code = 'nulkin' THEN 'Froxor Xorzun'
        ELSE 'Various'
    END AS iconic_identity,
    CASE
        WHEN style IS NOT NULL THEN 'Core Set'
        WHEN code IN ('oddwire', 'nulkin') THEN 'Deluxe Box'
        ELSE 'Expansion'
    END AS release_class,
    '#' || regexp_replace(coalesce(color, '000000'), '^#', '') AS color_hex,
    'faction-' || code AS css_class,
    name[:1] AS abbreviation,
    num_cards,
    faction_tier
FROM dim_factions
JOIN linked_lookups ON endpoint = 'factions' AND code = faction_code
LEFT JOIN styles USING (faction_code)
