-- needs: typed_planets, typed_films, typed_cards
WITH move_numbers AS (
    SELECT try_cast(regexp_extract(COLUMNS(['accuracy', 'pp', 'power']), '^\d{1,18}$') AS BIGINT)
    FROM raw_moves
),
counted(check_name, severity, failures) AS (
    SELECT 'people_name', 'error', count(*)
    FROM raw_people
    WHERE name IS NULL
    UNION ALL
    SELECT 'creature_name', 'error', count(*)
    FROM raw_creatures
    WHERE name IS NULL
    UNION ALL
    SELECT 'card_title', 'error', count(*)
    FROM typed_cards
    WHERE title IS NULL
    UNION ALL
    SELECT 'card_faction', 'error', count(*)
    FROM typed_cards
    WHERE faction_code IS NULL
    UNION ALL
    SELECT 'film_release', 'error', count(*)
    FROM typed_films
    WHERE release_date IS NULL
    UNION ALL
    SELECT 'film_episode', 'error', count(*)
    FROM typed_films
    WHERE coalesce(episode_id, 0) NOT BETWEEN 1 AND 9
    UNION ALL
    SELECT 'card_side', 'error', count(*)
    FROM typed_cards
    WHERE side_code NOT IN ('corp', 'runner')
    UNION ALL
    SELECT 'agenda_points', 'error', count(*)
    FROM typed_cards
    WHERE type_code = 'agenda' AND agenda_points IS NULL
    UNION ALL
    SELECT 'runner_agenda', 'error', count(*)
    FROM typed_cards
    WHERE type_code = 'agenda' AND side_code = 'runner'
    UNION ALL
    SELECT 'pack_code', 'error', count(code)
    FROM (SELECT code FROM raw_packs GROUP BY code HAVING count(*) > 1)
    UNION ALL
    SELECT 'planet_water', 'warn', count(*)
    FROM typed_planets
    WHERE surface_water > 100
    UNION ALL
    SELECT 'creature_weight', 'warn', count(*)
    FROM raw_creatures
    WHERE regexp_full_match(weight, '0{1,18}')
    UNION ALL
    SELECT 'move_accuracy', 'warn', count(*)
    FROM move_numbers
    WHERE accuracy > 100
    UNION ALL
    SELECT 'move_pp', 'warn', count(*)
    FROM move_numbers
    WHERE pp NOT BETWEEN 1 AND 40
    UNION ALL
    SELECT 'move_power', 'warn', count(*)
    FROM move_numbers
    WHERE power > 250
    UNION ALL
    SELECT 'ice_strength', 'warn', count(*)
    FROM typed_cards
    WHERE type_code = 'ice' AND strength IS NULL
    UNION ALL
    SELECT 'agenda_pair', 'warn', count(*)
    FROM typed_cards
    WHERE list_count([advancement_cost, agenda_points]) = 1
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM counted
