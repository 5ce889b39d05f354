-- needs: typed_craft
SELECT
    craft_id,
    kind,
    craft_name,
    cost_in_credits,
    length_m,
    cargo_capacity,
    passengers,
    crew,
    hyperdrive_rating,
    mglt,
    max_speed,
    crew + passengers AS total_capacity,
    len(pilots) AS pilot_count,
    len(films) AS listed_films
FROM typed_craft
