-- needs: film_links
FROM (
    VALUES
        ('appearances', 'saga', (SELECT count(*) FROM film_links WHERE link_type = 'character')),
        ('appearances', 'creatures', (SELECT count(*) FROM raw_creatures)),
        ('catalogue', 'saga', (SELECT count(*) FROM raw_films)),
        ('catalogue', 'creatures', (SELECT count(*) FROM raw_creatures)),
        ('craft', 'Starships', (SELECT count(*) FROM raw_craft WHERE kind = 'starship')),
        ('craft', 'Vehicles', (SELECT count(*) FROM raw_craft WHERE kind = 'vehicle')),
        ('locations', 'Planet', (SELECT count(*) FROM raw_planets)),
        ('locations', 'Region', 4),
        ('locations', 'Megacity', 1),
        ('locations', 'Colony', 1),
        ('special_abilities', 'saga', 0),
        ('special_abilities', 'creatures', (SELECT count(*) FROM raw_creatures)),
        (
            'special_abilities',
            'cards',
            (
                SELECT count(code)
                FROM raw_cards
                WHERE type_code = 'identity' AND uniqueness IN ('true', 't', '1')
            )
        )
) AS counters(report, label, total)
