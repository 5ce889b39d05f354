-- needs: labelled_craft
SELECT
    craft_id AS vehicle_id,
    model,
    manufacturer,
    craft_class AS vehicle_class,
    crew + passengers AS total_capacity,
    CASE
        WHEN contains(class, 'airspeeder') THEN 'Air'
        WHEN contains(class, 'snow') THEN 'Snow/Ice'
        WHEN regexp_matches(class, 'walker|speeder|crawler') THEN 'Ground'
        WHEN contains(class, 'submarine') THEN 'Water'
        WHEN contains(class, 'barge') AND contains(class, 'sail') THEN 'Ground/Water'
        WHEN contains(lower(craft_name), 'snow') THEN 'Snow/Ice'
        WHEN contains(class, 'repulsor') THEN 'Air/Ground'
        ELSE 'Multi-terrain'
    END AS terrain_capability,
    affiliation,
    is_iconic
FROM labelled_craft
WHERE kind = 'vehicle'
