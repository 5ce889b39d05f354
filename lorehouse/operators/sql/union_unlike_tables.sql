SELECT source_relation, id, name, height, mass, weight, homeworld, classification, climate, created
FROM (
    SELECT 'raw_people' AS source_relation, *
    FROM raw_people
    UNION ALL BY NAME
    SELECT 'raw_species' AS source_relation, *
    FROM raw_species
    UNION ALL BY NAME
    SELECT 'raw_planets' AS source_relation, *
    FROM raw_planets
    UNION ALL BY NAME
    SELECT 'raw_creatures' AS source_relation, *
    FROM raw_creatures
)
