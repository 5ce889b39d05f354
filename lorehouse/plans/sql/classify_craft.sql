-- needs: typed_craft
WITH lowered AS (
    SELECT craft_id, kind, length_m, lower(craft_class) AS class, lower(craft_name) AS name
    FROM typed_craft
)
SELECT
    craft_id,
    kind,
    CASE
        WHEN class IN ('corvette', 'frigate', 'dreadnought') THEN 'Military'
        WHEN class IN ('transport', 'freighter', 'yacht') OR name LIKE '%transport%' THEN 'Commercial'
        WHEN class IN ('starfighter', 'bomber', 'assault ship') OR name LIKE '%fighter%' THEN 'Starfighter'
        ELSE 'Other'
    END AS purpose,
    NULL::VARCHAR AS size_class
FROM lowered
WHERE kind = 'starship'
UNION ALL
SELECT
    craft_id,
    kind,
    CASE
        WHEN regexp_matches(class, 'walker|tank|fighter|bomber') THEN 'Military'
        WHEN class LIKE '%transport%' THEN 'Transport'
        WHEN class LIKE '%speeder%' THEN if(name LIKE '%military%', 'Military', 'Civilian')
        WHEN class LIKE '%shuttle%' THEN 'Transport'
        WHEN regexp_matches(class, 'barge|yacht') THEN 'Leisure/Luxury'
        WHEN regexp_matches(class, 'crawler|digger') THEN 'Industrial'
        ELSE 'Multipurpose'
    END,
    CASE
        WHEN length_m > 100 THEN 'Massive'
        WHEN length_m > 20 THEN 'Large'
        WHEN length_m > 10 THEN 'Medium'
        WHEN length_m > 5 THEN 'Small'
        ELSE 'Tiny'
    END
FROM lowered
WHERE kind = 'vehicle'
