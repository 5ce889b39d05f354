-- needs: dim_characters
WITH counts(universe, entity_type, entity_count) AS (
    VALUES
        ('saga', 'Characters', (SELECT count(*) FROM raw_people)),
        ('creatures', 'Characters', (SELECT count(*) FROM raw_creatures)),
        ('cards', 'Characters', (SELECT count(*) FROM dim_characters WHERE universe = 'cards')),
        ('saga', 'Locations', (SELECT count(*) FROM raw_planets)),
        ('creatures', 'Locations', 4),
        ('cards', 'Locations', 2)
)
SELECT
    *,
    3::BIGINT AS total_universes,
    (SELECT count(*) FROM dim_characters) AS total_characters,
    (SELECT count(*) + 6 FROM raw_planets) AS total_locations
FROM counts
