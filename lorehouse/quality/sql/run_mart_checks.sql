-- needs: fact_power_ratings, dim_films, bridge_film_links, fact_creatures, dim_creature_types, dim_cards
-- needs: dim_card_packs, dim_card_cycles, dim_card_types, dim_card_subtypes
WITH counted(check_name, severity, failures) AS (
    SELECT 'character_key', 'warn', count(*)
    FROM (SELECT 1 FROM dim_characters GROUP BY character_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'character_name', 'warn', count(*) - count(character_name)
    FROM dim_characters
    UNION ALL
    SELECT 'rated_character', 'error', count(*)
    FROM fact_power_ratings
    ANTI JOIN dim_characters USING (character_key)
    UNION ALL
    SELECT 'ratings_per_universe', 'error', count(*)
    FROM (
        SELECT universe, count(*)
        FROM fact_power_ratings
        GROUP BY ALL
        EXCEPT
        SELECT universe, count(*)
        FROM dim_characters
        GROUP BY ALL
    )
    UNION ALL
    SELECT 'all_films_listed', 'error', abs(count(*) - (SELECT count(*) FROM raw_films))
    FROM dim_films
    UNION ALL
    SELECT 'film_year', 'warn', count(*) - count(release_year)
    FROM dim_films
    UNION ALL
    SELECT 'linked_film', 'error', count(*)
    FROM bridge_film_links
    ANTI JOIN dim_films USING (film_id)
    UNION ALL
    SELECT 'known_primary_type', 'error', count(primary_type)
    FROM fact_creatures
    ANTI JOIN dim_creature_types ON type_key = primary_type_key
    UNION ALL
    SELECT 'known_pack', 'warn', count(pack_code)
    FROM dim_cards
    ANTI JOIN dim_card_packs USING (pack_code)
    UNION ALL
    SELECT 'pack_has_cards', 'warn', count(*)
    FROM dim_card_packs
    WHERE card_count = 0
    UNION ALL
    SELECT 'cycle_has_cards', 'warn', count(*)
    FROM dim_card_cycles
    WHERE card_count = 0
    UNION ALL
    SELECT 'type_side', 'warn', count(*)
    FROM dim_card_types
    WHERE side_code NOT IN ('corp', 'runner')
    UNION ALL
    SELECT 'subtype_sum', 'warn', count(*)
    FROM dim_card_subtypes
    WHERE card_count <> corp_count + runner_count
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM counted
