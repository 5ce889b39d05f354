-- needs: typed_species, entity_films
SELECT
    species_id,
    species_name,
    spoken_language,
    average_height,
    average_lifespan,
    coalesce(
        [
            kind[2]
            FOR kind IN [
                ['mammal', 'Mammalian'],
                ['reptile', 'Reptilian'],
                ['amphibian', 'Amphibian'],
                ['insect', 'Insectoid'],
                ['sentient', 'Sentient']
            ]
            IF contains(lower(classification), kind[1])
        ][1],
        classification
    ) AS species_type,
    if(
        designation ILIKE '%sentient%' AND designation NOT ILIKE '%non-sentient%', 'Sentient', 'Non-sentient'
    ) AS sentience,
    species_id IN (1, 2, 3, 5, 6) OR coalesce(linked_films, 0) >= 3 AS is_notable,
    CASE species_id WHEN 6 THEN 'High' WHEN 1 THEN 'Medium' ELSE 'Low/Unknown' END AS gift_prevalence
FROM typed_species
LEFT JOIN entity_films ON link_type = 'species' AND entity_id = species_id
