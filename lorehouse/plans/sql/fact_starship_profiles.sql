-- needs: labelled_craft
SELECT
    craft_id AS starship_id,
    model,
    CASE
        WHEN craft_id IN (6, 7, 8) THEN 'Prequel Era'
        WHEN craft_id IN (1, 2, 3, 12) THEN 'Original Trilogy Era'
        WHEN craft_id IN (11, 13) THEN 'Sequel Era'
        ELSE 'Unknown Era'
    END AS story_era,
    CASE
        WHEN regexp_matches(class, 'fighter|interceptor') THEN 'Combat - Fighter'
        WHEN regexp_matches(class, 'destroyer|cruiser|battleship|dreadnought') THEN 'Combat - Capital Ship'
        WHEN contains(class, 'bomber') THEN 'Combat - Bomber'
        WHEN contains(class, 'transport') THEN 'Transport'
        WHEN regexp_matches(class, 'shuttle|yacht|pleasure craft') THEN 'Personal/Diplomatic'
        WHEN contains(class, 'freighter') THEN 'Cargo'
        WHEN contains(class, 'station') THEN 'Battle Station'
        ELSE 'Multi-purpose'
    END AS starship_role,
    CASE
        WHEN length_m > 10000 THEN 'Massive (Station)'
        WHEN length_m > 1000 THEN 'Huge (Capital Ship)'
        WHEN length_m > 500 THEN 'Very Large'
        WHEN length_m > 100 THEN 'Large'
        WHEN length_m > 50 THEN 'Medium'
        WHEN length_m > 20 THEN 'Small'
        WHEN length_m >= 0 THEN 'Tiny'
        ELSE 'Unknown'
    END AS size_class,
    CASE
        WHEN hyperdrive_rating <= 0.5 THEN 'Ultra Fast'
        WHEN hyperdrive_rating <= 1 THEN 'Very Fast'
        WHEN hyperdrive_rating <= 2 THEN 'Fast'
        WHEN hyperdrive_rating <= 3 THEN 'Average'
        WHEN hyperdrive_rating <= 4 THEN 'Slow'
        WHEN hyperdrive_rating > 4 THEN 'Very Slow'
        ELSE 'Unknown'
    END AS drive_class,
    CASE
        WHEN cost_in_credits >= 1e9 THEN 'Capital Investment'
        WHEN cost_in_credits >= 1e8 THEN 'Military Grade'
        WHEN cost_in_credits >= 1e7 THEN 'Very Expensive'
        WHEN cost_in_credits >= 1e6 THEN 'Expensive'
        WHEN cost_in_credits >= 1e5 THEN 'Moderate'
        WHEN cost_in_credits >= 0 THEN 'Affordable'
        ELSE 'Unknown'
    END AS cost_class,
    coalesce(crew, 0) + coalesce(passengers, 0) AS seats,
    coalesce(passengers / nullif(crew, 0), 0) AS passengers_per_crew,
    coalesce(cargo_capacity / nullif(length_m, 0), 0) AS cargo_per_metre,
    coalesce(100 / nullif(hyperdrive_rating, 0), 0) AS drive_performance,
    affiliation,
    is_iconic
FROM labelled_craft
WHERE kind = 'starship'
