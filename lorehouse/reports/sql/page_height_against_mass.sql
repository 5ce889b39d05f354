-- needs: dim_saga_characters
SELECT people_id, character_name, height_cm, mass_kg, homeworld_name AS planet_name
FROM dim_saga_characters
WHERE list_count([height_cm, mass_kg]) = 2
