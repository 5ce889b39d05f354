-- needs: stage_people, character_labels, entity_films, listed_pilots, bridge_character_species
SELECT
    people_id,
    md5(people_id::VARCHAR) AS character_key,
    name AS character_name,
    homeworld_id,
    (SELECT min(species_id) FROM bridge_character_species WHERE character_id = people_id) AS species_id,
    birth_year,
    hair_color,
    skin_color,
    eye_color,
    coalesce(linked_films, 0) AS film_count,
    (SELECT count(*) FROM listed_pilots WHERE pilot_id = people_id AND kind = 'starship') AS starship_count,
    (SELECT count(*) FROM listed_pilots WHERE pilot_id = people_id AND kind = 'vehicle') AS vehicle_count,
    affiliation,
    gift,
    CASE
        WHEN part = 'Protagonist/Antagonist' THEN 'S'
        WHEN film_count > 2 THEN 'A'
        WHEN film_count = 2 THEN 'B'
        ELSE 'C'
    END AS character_tier
FROM stage_people
JOIN character_labels USING (people_id)
LEFT JOIN entity_films ON link_type = 'character' AND entity_id = people_id
