-- needs: typed_craft
SELECT
    *,
    lower(craft_class) AS class,
    craft_id IN (1, 2, 4, 5, 10, 12) AS is_iconic,
    CASE
        WHEN craft_name ILIKE '%military%' THEN 'Dominion'
        WHEN craft_id IN (1, 2, 10, 12) THEN 'Free Worlds'
        ELSE 'Civilian/Neutral'
    END AS affiliation
FROM typed_craft
