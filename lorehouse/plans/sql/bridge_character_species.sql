-- needs: species_members
SELECT
    character_id,
    species_id,
    md5(character_id || '-' || species_id) AS character_species_key,
    p.name AS character_name,
    p.gender,
    s.name AS species_name,
    s.classification
FROM (FROM species_members UNION VALUES (1, 1), (2, 2), (3, 2), (4, 1))
JOIN raw_people p ON p.id = character_id
JOIN raw_species s ON s.id = species_id
