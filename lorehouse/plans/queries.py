"""Standalone jobs that compute each model directly from the raw tables in `data_dir`.

Any tables these jobs write go to the checkpoint directory; use `lorehouse.plans.build` for a persistent warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.ingest.loader import load_responses
from lorehouse.operators.reshape import union_tables
from lorehouse.plans import (
    build,
    card_sets,
    cards,
    conformed,
    craft,
    creature_types,
    creatures,
    game_traits,
    labels,
    refresh,
    saga,
    saga_links,
    saga_traits,
    staging,
    type_ratings,
    wide,
)
from lorehouse.plans.catalog import MARTS, get_models
from lorehouse.plans.model import LOADED_AT, Frames, Model, compute_from_raw
from lorehouse.sources.store import create_scratch_store
from lorehouse.sources.tables import read_table


def _materialize_model(model: Model, spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a model with its load timestamp, run its data quality checks and read it back."""
    store = create_scratch_store(spark, "warehouse")
    return store.read(
        build.publish_model(store, model, compute_from_raw(model, spark, data_dir))
    ).drop(LOADED_AT)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all marts and list them with their row counts."""
    store = create_scratch_store(spark, "warehouse")
    build.build(spark, data_dir, store.folder.path)
    return build.list_tables(store, [mart.name for mart in MARTS])


def build_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed saga API responses into raw tables and build the wide saga table from them."""
    raw_store = create_scratch_store(spark, "raw")
    warehouse_store = create_scratch_store(spark, "warehouse")
    load_responses(read_table(spark, data_dir, "api_responses"), raw_store, "saga")
    build.build(
        spark, raw_store.folder.path, warehouse_store.folder.path, [wide.obt_saga]
    )
    return warehouse_store.read(wide.obt_saga.name).drop(LOADED_AT)


def refresh_changed_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five marts in a scratch warehouse, refresh them from the landed saga records and return change counts."""
    marts = get_models(
        [
            "dim_saga_characters",
            "dim_planets",
            "obt_saga",
            "obt_all_universes",
            "fact_creatures",
        ]
    )
    store = create_scratch_store(spark, "warehouse")
    refresh.import_raw_tables(
        store, data_dir, {name for mart in marts for name in mart.raw_inputs()}
    )
    build.build(spark, store.folder.path, store.folder.path, marts)
    responses = read_table(spark, data_dir, "api_responses").filter(
        F.col("api_source") == "saga"
    )
    return refresh.refresh(responses, store).filter(
        F.col("table_name").isin([mart.name for mart in marts])
    )


def stage_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faction, card type and creature type lookup tables as loaded."""
    return compute_from_raw(staging.stg_code_tables, spark, data_dir)


def stage_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged saga characters with typed attributes."""
    return compute_from_raw(staging.stg_people, spark, data_dir).drop(
        "url", "raw_gender"
    )


def stage_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged planets with typed measures and terrain flags."""
    flag_cols = ["is_temperate", "has_vegetation", "is_desert_world", "is_water_world"]
    planets = compute_from_raw(staging.stg_planets, spark, data_dir)
    return planets.select(
        "planet_id", "planet_name", *staging.PLANET_MEASURES, *flag_cols
    )


def stage_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged films with typed episode IDs and dates, and the sizes of their ID arrays."""
    count_cols = [f"{entity_type}_count" for entity_type in staging.FILM_LIST_COLUMNS]
    films = compute_from_raw(staging.stg_films, spark, data_dir)
    return films.select(
        "film_id",
        "title",
        "episode_id",
        "release_date",
        "created_at",
        *count_cols,
        "trilogy",
    )


def stage_craft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged starships and vehicles with typed measures."""
    derived_cols = ["max_speed", "total_capacity", "pilot_count", "listed_films"]
    staged_craft = compute_from_raw(staging.stg_craft, spark, data_dir)
    return staged_craft.select(
        "craft_id", "kind", "craft_name", *staging.CRAFT_MEASURES, *derived_cols
    )


def stage_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged species with typed measures and sorted member IDs."""
    species = compute_from_raw(staging.stg_species, spark, data_dir).drop(
        "created_at", "edited_at", "url"
    )
    return species.withColumn("member_ids", F.sort_array("member_ids"))


def stage_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged creatures with typed measures, creature types and stats."""
    return compute_from_raw(staging.stg_creatures, spark, data_dir).drop(
        "abilities", "moves"
    )


def stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged moves with typed numeric columns (no defaults applied) and names parsed from JSON."""
    return compute_from_raw(staging.stg_moves, spark, data_dir).drop("signed_priority")


def stage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and stage items from the landed API responses, since they have no raw table yet."""
    raw_store = create_scratch_store(spark, "raw")
    load_responses(
        read_table(spark, data_dir, "api_responses").filter(
            F.col("endpoint") == "items"
        ),
        raw_store,
        "creatures",
    )
    return compute_from_raw(staging.stg_items, spark, raw_store.folder.path)


def stage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged cards with thirteen typed numeric columns, excluding cards without a code."""
    return compute_from_raw(staging.stg_cards, spark, data_dir)


def stage_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged packs with typed position, size and release date."""
    return compute_from_raw(staging.stg_packs, spark, data_dir)


def classify_craft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify starships and vehicles by purpose and size."""
    return compute_from_raw(craft.craft_classes, spark, data_dir)


def bridge_character_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping of characters to species."""
    return compute_from_raw(saga_links.bridge_character_species, spark, data_dir)


def bridge_craft_pilots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return craft-pilot pairs with their shared films."""
    return compute_from_raw(saga_links.bridge_craft_pilots, spark, data_dir)


def character_starship_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return character-starship pairs that appear in the same film."""
    return compute_from_raw(saga_links.character_starship_pairs, spark, data_dir)


def bridge_character_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's film appearances with their story and release order."""
    return compute_from_raw(saga_links.bridge_character_films, spark, data_dir)


def bridge_film_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planet's film appearances with their story and release order."""
    return compute_from_raw(saga_links.bridge_film_planets, spark, data_dir)


def dim_saga_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saga characters with their homeworlds and films."""
    return compute_from_raw(saga.dim_saga_characters, spark, data_dir)


def dim_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with their linked entity counts."""
    return compute_from_raw(saga.dim_films, spark, data_dir)


def dim_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planets with their residents, films and classifications."""
    return compute_from_raw(saga.dim_planets, spark, data_dir)


def dim_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species with their members, films and co-appearances."""
    return compute_from_raw(saga.dim_species, spark, data_dir)


def fact_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's character counts by gender and craft-to-character ratio."""
    return compute_from_raw(saga.fact_films, spark, data_dir)


def dim_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with their films and ratings."""
    return compute_from_raw(craft.dim_vehicles, spark, data_dir)


def fact_starships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starships with their measures and films."""
    return compute_from_raw(craft.fact_starships, spark, data_dir)


def starship_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starship's effectiveness score and formatted cost."""
    return compute_from_raw(craft.starship_scores, spark, data_dir)


def fact_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures with their types, size and stat totals."""
    return compute_from_raw(creatures.fact_creatures, spark, data_dir)


def fact_creature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's battle stats and derived classifications."""
    return compute_from_raw(creatures.fact_creature_stats, spark, data_dir)


def creature_stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creatures' exact percentile ranks for HP and total base stats."""
    return compute_from_raw(creatures.creature_stat_percentiles, spark, data_dir)


def dim_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abilities with gapless IDs and usage-based rarity labels."""
    return compute_from_raw(creatures.dim_abilities, spark, data_dir)


def dim_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moves with their effect and power categories."""
    return compute_from_raw(creatures.dim_moves, spark, data_dir)


def bridge_creature_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creature-move pairs with their learn methods."""
    return compute_from_raw(creatures.bridge_creature_moves, spark, data_dir)


def bridge_creature_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping of creatures to abilities."""
    return compute_from_raw(creatures.bridge_creature_abilities, spark, data_dir)


def dim_creature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creature types with their strengths and weaknesses."""
    return compute_from_raw(creature_types.dim_creature_types, spark, data_dir)


def fact_type_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effectiveness matrix of attacking types against defending types."""
    return compute_from_raw(creature_types.fact_type_matchups, spark, data_dir)


def dual_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attacking type's effectiveness against dual-type creatures."""
    return compute_from_raw(creature_types.dual_type_coverage, spark, data_dir)


def dim_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards with their faction and type names."""
    return compute_from_raw(cards.dim_cards, spark, data_dir)


def dim_factions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factions with their card counts by category."""
    return compute_from_raw(cards.dim_factions, spark, data_dir)


def fact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's efficiency, popularity and value metrics."""
    return compute_from_raw(cards.fact_cards, spark, data_dir)


def fact_card_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card power scores and tiers."""
    return compute_from_raw(cards.fact_card_power, spark, data_dir)


def dim_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed character dimension for all three universes."""
    return compute_from_raw(conformed.dim_characters, spark, data_dir)


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed location dimension for all three universes."""
    return compute_from_raw(conformed.dim_locations, spark, data_dir)


def fact_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's power rating."""
    return compute_from_raw(conformed.fact_power_ratings, spark, data_dir)


def bridge_film_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the mapping of films to their linked entities."""
    return _materialize_model(saga_links.bridge_film_links, spark, data_dir)


def obt_saga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize, validate and return the wide table of characters, homeworlds and films."""
    return _materialize_model(wide.obt_saga, spark, data_dir)


def obt_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize, validate and return the wide table of creatures and abilities."""
    return _materialize_model(wide.obt_creatures, spark, data_dir)


def obt_all_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize, validate and return the wide table of saga characters and creatures."""
    return _materialize_model(wide.obt_all_universes, spark, data_dir)


def curated_entity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated labels for characters, pilots, craft, abilities, moves, types, factions and cards."""
    return compute_from_raw(labels.dim_entity_labels, spark, data_dir)


def curated_mart_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot and union the curated attributes of the card, faction, ability, pilot and starship marts."""
    resolver = Frames(spark, data_dir)
    attributes_by_mart = {
        game_traits.fact_card_standing: ["popularity_tier", "deck_impact"],
        game_traits.dim_faction_profiles: ["iconic_identity", "release_class"],
        game_traits.dim_ability_traits: ["primary_stat"],
        saga_traits.bridge_pilot_profiles: ["story_era"],
        saga_traits.fact_starship_profiles: ["story_era"],
    }
    return union_tables(
        {
            mart.name: resolver[mart].unpivot(
                F.concat_ws("-", *mart.key).alias("row_key"), cols, "attribute", "value"
            )
            for mart, cols in attributes_by_mart.items()
        },
        source_column="table_name",
    )


def bridge_planet_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planet's film appearances, flagging the first in story order and in release order."""
    return compute_from_raw(saga_links.bridge_planet_settings, spark, data_dir)


def dim_type_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creature types with their curated ratings, partners and colours."""
    return compute_from_raw(type_ratings.dim_type_ratings, spark, data_dir)


def fact_saga_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saga character's species, film and craft counts, and tier."""
    return compute_from_raw(saga_traits.fact_saga_characters, spark, data_dir)


def bridge_character_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's role per film."""
    return compute_from_raw(saga_traits.bridge_character_roles, spark, data_dir)


def bridge_planet_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping of characters to homeworlds."""
    return compute_from_raw(saga_traits.bridge_planet_residents, spark, data_dir)


def dim_planet_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planet's measures, primary terrain and narrative importance."""
    return compute_from_raw(saga_traits.dim_planet_traits, spark, data_dir)


def dim_species_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species with their life form category, sentience and prominence."""
    return compute_from_raw(saga_traits.dim_species_traits, spark, data_dir)


def dim_vehicle_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's terrain, affiliation and capacity."""
    return compute_from_raw(saga_traits.dim_vehicle_traits, spark, data_dir)


def fact_starship_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each starship's role, classifications and efficiency ratios."""
    return compute_from_raw(saga_traits.fact_starship_profiles, spark, data_dir)


def dim_craft_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each craft's pilot names, supplies and cargo in human-readable units."""
    return compute_from_raw(saga_traits.dim_craft_manifests, spark, data_dir)


def fact_move_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's accuracy class, competitive score and rarity."""
    return compute_from_raw(game_traits.fact_move_ratings, spark, data_dir)


def bridge_move_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creature-move pairs with their learn method type and natural and signature move flags."""
    return compute_from_raw(game_traits.bridge_move_learning, spark, data_dir)


def fact_card_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's timing, popularity tier and rotation status."""
    return compute_from_raw(game_traits.fact_card_standing, spark, data_dir)


def faction_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each faction's side, play style and colour, joined with its card count and tier."""
    resolver = Frames(spark, data_dir)
    faction_stats = resolver[cards.dim_factions].select(
        "faction_code", "num_cards", "faction_tier"
    )
    return resolver[game_traits.dim_faction_profiles].join(
        faction_stats, "faction_code"
    )


def bridge_pilot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return craft-pilot pairs with the pilot's skill and affiliation."""
    return compute_from_raw(saga_traits.bridge_pilot_profiles, spark, data_dir)


def dim_film_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's production credits, era and importance."""
    return compute_from_raw(saga_traits.dim_film_traits, spark, data_dir)


def dim_ability_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ability's first generation, mostly-hidden flag and curated tier."""
    return compute_from_raw(game_traits.dim_ability_traits, spark, data_dir)


def dim_type_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature type's strength and weakness counts and curated categories."""
    return compute_from_raw(game_traits.dim_type_traits, spark, data_dir)


def fact_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matchup's coverage value, counting creatures by both primary and secondary type."""
    return compute_from_raw(game_traits.fact_type_coverage, spark, data_dir)


def dim_card_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packs with their card counts per side."""
    return compute_from_raw(card_sets.dim_card_packs, spark, data_dir)


def dim_card_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cycles with their pack and card counts and release date range."""
    return compute_from_raw(card_sets.dim_card_cycles, spark, data_dir)


def dim_card_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card types with their card counts per side."""
    return compute_from_raw(card_sets.dim_card_types, spark, data_dir)


def dim_card_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card subtypes (keywords) with their card counts per side."""
    return compute_from_raw(card_sets.dim_card_subtypes, spark, data_dir)
