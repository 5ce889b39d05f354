-- needs: typed_cards
WITH move_numbers AS (
    SELECT
        name,
        try_cast(regexp_extract(effect_chance, '^\d{1,18}$') AS BIGINT) AS effect_chance,
        try_cast(regexp_extract(priority, '^-?\d{1,18}$') AS BIGINT) AS priority
    FROM raw_moves
),
ids(origin, id) AS (
    SELECT 'raw_people', id
    FROM raw_people
    UNION ALL
    SELECT 'raw_planets', id
    FROM raw_planets
    UNION ALL
    SELECT 'raw_species', id
    FROM raw_species
    UNION ALL
    SELECT 'raw_films', id
    FROM raw_films
    UNION ALL
    SELECT 'raw_craft', id
    FROM raw_craft
    UNION ALL
    SELECT 'raw_creatures', id
    FROM raw_creatures
    UNION ALL
    SELECT 'raw_moves', id
    FROM raw_moves
    UNION ALL
    SELECT 'raw_cards', id
    FROM raw_cards
    UNION ALL
    SELECT 'raw_packs', id
    FROM raw_packs
),
repeats AS (
    SELECT origin, id
    FROM ids
    GROUP BY ALL
    HAVING count(*) > 1
),
counted(check_name, severity, failures) AS (
    SELECT 'planet_name', 'error', count(*) - count(name)
    FROM raw_planets
    UNION ALL
    SELECT 'species_name', 'error', count(*) - count(name)
    FROM raw_species
    UNION ALL
    SELECT 'craft_name', 'error', count(*) - count(name)
    FROM raw_craft
    UNION ALL
    SELECT 'craft_kind', 'error', count(*)
    FROM raw_craft
    WHERE kind NOT IN ('starship', 'vehicle')
    UNION ALL
    SELECT 'film_title', 'error', count(*) - count(title)
    FROM raw_films
    UNION ALL
    SELECT 'move_name', 'error', count(*) - count(name)
    FROM move_numbers
    UNION ALL
    SELECT 'move_effect_chance', 'warn', count(*)
    FROM move_numbers
    WHERE effect_chance > 100
    UNION ALL
    SELECT 'move_priority', 'warn', count(*)
    FROM move_numbers
    WHERE priority NOT BETWEEN -7 AND 5
    UNION ALL
    SELECT 'card_type', 'error', count(*) - count(type_code)
    FROM typed_cards
    UNION ALL
    SELECT 'agenda_range', 'warn', count(*)
    FROM typed_cards
    WHERE agenda_points > 3
    UNION ALL
    SELECT 'pack_name', 'error', count(*) - count(name)
    FROM raw_packs
    UNION ALL
    SELECT 'pack_cycle', 'error', count(*) - count(cycle_code)
    FROM raw_packs
    UNION ALL
    SELECT 'lookup_code', 'error', count(*) - count(code)
    FROM raw_lookups
    UNION ALL
    SELECT 'lookup_code_unique', 'error', count(*)
    FROM (SELECT 1 FROM raw_lookups GROUP BY endpoint, code HAVING count(*) > 1)
    UNION ALL
    SELECT 'raw_' || name || '_id_unique', 'error', (SELECT count(*) FROM repeats WHERE origin = 'raw_' || name)
    FROM unnest(
        ['people', 'planets', 'species', 'films', 'craft', 'creatures', 'moves', 'cards', 'packs']
    ) t(name)
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM counted
