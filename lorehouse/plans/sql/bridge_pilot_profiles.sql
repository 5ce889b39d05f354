-- needs: listed_pilots, character_labels, entity_films
SELECT
    craft_id,
    pilot_id,
    c.name AS craft_name,
    p.name AS pilot_name,
    try_cast(
        regexp_extract(replace(birth_year, ',', ''), '^(\d{1,18}(\.\d+)?)[A-Za-z]*$', 1) AS DOUBLE
    ) AS pilot_age,
    CASE
        WHEN pilot_id IN (1, 11, 14) THEN 'Legendary'
        WHEN pilot_id IN (4, 13) THEN 'Expert'
        WHEN pilot_id IN (5, 10) THEN 'Gifted'
        WHEN lower(c.craft_class) IN ('starfighter', 'assault ship', 'bomber', 'interceptor', 'cruiser')
            THEN 'Military Trained'
        ELSE 'Standard'
    END AS pilot_skill,
    CASE
        WHEN pilot_id IN (4, 10, 13, 14) THEN 'Veteran'
        WHEN pilot_id IN (1, 11) THEN 'Advanced'
        ELSE 'Basic'
    END AS pilot_experience,
    affiliation,
    gift <> 'None' AS is_gifted,
    CASE
        WHEN lower(c.craft_class) IN ('starfighter', 'interceptor', 'bomber', 'assault ship') THEN 'Combat'
        WHEN lower(c.craft_class) IN ('freighter', 'light freighter', 'transport') THEN 'Transport'
        WHEN lower(c.craft_class) IN ('yacht', 'patrol craft', 'sail barge', 'speeder') THEN 'Personal'
        WHEN lower(c.craft_class) IN ('battlecruiser', 'cruiser', 'dreadnought') THEN 'Capital Ship'
        ELSE 'Utility'
    END AS craft_duty,
    (pilot_id, craft_id) IN ((1, 10), (3, 6), (5, 3), (9, 1), (13, 10)) AS is_iconic_pairing,
    CASE
        WHEN pilot_id IN (10, 11) THEN 'Prequel Era'
        WHEN pilot_id IN (1, 4, 5, 13, 14) THEN 'Original Trilogy Era'
        WHEN pilot_id IN (3, 9) THEN 'Sequel Era'
        ELSE 'Unknown Era'
    END AS story_era,
    coalesce(pf.titles, 'None') AS pilot_films,
    coalesce(cf.titles, 'None') AS craft_films
FROM listed_pilots
JOIN raw_craft c ON c.id = craft_id
JOIN raw_people p ON p.id = pilot_id
JOIN character_labels ON people_id = pilot_id
LEFT JOIN entity_films pf ON pf.link_type = 'character' AND pf.entity_id = pilot_id
LEFT JOIN entity_films cf ON cf.link_type = c.kind AND cf.entity_id = craft_id
