-- needs: bridge_film_links, bridge_character_species, bridge_craft_pilots, bridge_character_films,
-- needs: bridge_film_planets, bridge_creature_moves, bridge_creature_abilities, dim_saga_characters, dim_films,
-- needs: dim_planets, dim_species, dim_vehicles, dim_creature_types, dim_abilities, dim_moves, dim_cards,
-- needs: dim_factions, dim_characters, dim_locations, fact_starships, fact_films, fact_creatures,
-- needs: fact_creature_stats, fact_type_matchups, fact_cards, fact_card_power, fact_power_ratings, obt_saga,
-- needs: obt_creatures, obt_all_universes
SELECT table_name, split_part(table_name, '_', 1) AS table_kind, row_count
FROM (
    SELECT 'bridge_film_links', count(*)
    FROM bridge_film_links
    UNION ALL
    SELECT 'bridge_character_species', count(*)
    FROM bridge_character_species
    UNION ALL
    SELECT 'bridge_craft_pilots', count(*)
    FROM bridge_craft_pilots
    UNION ALL
    SELECT 'bridge_character_films', count(*)
    FROM bridge_character_films
    UNION ALL
    SELECT 'bridge_film_planets', count(*)
    FROM bridge_film_planets
    UNION ALL
    SELECT 'bridge_creature_moves', count(*)
    FROM bridge_creature_moves
    UNION ALL
    SELECT 'bridge_creature_abilities', count(*)
    FROM bridge_creature_abilities
    UNION ALL
    SELECT 'dim_saga_characters', count(*)
    FROM dim_saga_characters
    UNION ALL
    SELECT 'dim_films', count(*)
    FROM dim_films
    UNION ALL
    SELECT 'dim_planets', count(*)
    FROM dim_planets
    UNION ALL
    SELECT 'dim_species', count(*)
    FROM dim_species
    UNION ALL
    SELECT 'dim_vehicles', count(*)
    FROM dim_vehicles
    UNION ALL
    SELECT 'dim_creature_types', count(*)
    FROM dim_creature_types
    UNION ALL
    SELECT 'dim_abilities', count(*)
    FROM dim_abilities
    UNION ALL
    SELECT 'dim_moves', count(*)
    FROM dim_moves
    UNION ALL
    SELECT 'dim_cards', count(*)
    FROM dim_cards
    UNION ALL
    SELECT 'dim_factions', count(*)
    FROM dim_factions
    UNION ALL
    SELECT 'dim_characters', count(*)
    FROM dim_characters
    UNION ALL
    SELECT 'dim_locations', count(*)
    FROM dim_locations
    UNION ALL
    SELECT 'fact_starships', count(*)
    FROM fact_starships
    UNION ALL
    SELECT 'fact_films', count(*)
    FROM fact_films
    UNION ALL
    SELECT 'fact_creatures', count(*)
    FROM fact_creatures
    UNION ALL
    SELECT 'fact_creature_stats', count(*)
    FROM fact_creature_stats
    UNION ALL
    SELECT 'fact_type_matchups', count(*)
    FROM fact_type_matchups
    UNION ALL
    SELECT 'fact_cards', count(*)
    FROM fact_cards
    UNION ALL
    SELECT 'fact_card_power', count(*)
    FROM fact_card_power
    UNION ALL
    SELECT 'fact_power_ratings', count(*)
    FROM fact_power_ratings
    UNION ALL
    SELECT 'obt_saga', count(*)
    FROM obt_saga
    UNION ALL
    SELECT 'obt_creatures', count(*)
    FROM obt_creatures
    UNION ALL
    SELECT 'obt_all_universes', count(*)
    FROM obt_all_universes
) AS counted(table_name, row_count)
