"""Conformed dimensions and facts that span the three universes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.values import parse_boolean
from lorehouse.operators.reshape import union_by_name
from lorehouse.plans.cards import is_type
from lorehouse.plans.model import table, view
from lorehouse.plans.staging import stg_cards, stg_people, stg_planets
from lorehouse.sources.tables import create_inline_table

UNIVERSES = ("saga", "creatures", "cards")

# Seed data for the two games, whose APIs provide no locations.
LOCATION_SCHEMA = "source_id string, universe string, location_name string, location_type string, population bigint"
SEED_LOCATIONS = (
    ("rg_1", "creatures", "Velmora", "Region", 9_000_000),
    ("rg_2", "creatures", "Oskarn", "Region", 6_500_000),
    ("rg_3", "creatures", "Thuvale", "Region", 4_200_000),
    ("rg_4", "creatures", "Zorrith", "Region", 3_100_000),
    ("ct_1", "cards", "Neovarra", "Megacity", 420_000_000),
    ("ct_2", "cards", "Farlume", "Colony", 2_600_000),
)

# There is no cross-universe power metric yet, so every character gets the middle rating as a placeholder.
POWER_SCORE = 3
POWER_TIER = "C-Tier"


@view(stg_people, "raw_creatures", stg_cards)
def all_characters(
    people: DataFrame, creatures: DataFrame, cards: DataFrame
) -> DataFrame:
    """Union people, creatures and identity cards. Surrogate keys are defined once so every fact joins to the dimension."""

    def conform_source(
        df: DataFrame,
        universe: str,
        raw_id_column: str,
        source_id_column: str,
        name_column: str,
        has_abilities: Column,
    ) -> DataFrame:
        return df.select(
            F.lit(universe).alias("universe"),
            F.col(raw_id_column).alias("raw_id"),
            F.col(source_id_column).cast("string").alias("character_source_id"),
            surrogate_key(F.lit(universe), source_id_column).alias("character_key"),
            F.col(name_column).alias("character_name"),
            has_abilities.alias("has_special_abilities"),
        )

    identities = cards.filter(is_type("identity"))
    return union_by_name(
        [
            conform_source(
                people, "saga", "people_id", "people_id", "name", F.lit(False)
            ),
            conform_source(creatures, "creatures", "id", "id", "name", F.lit(True)),
            conform_source(
                identities,
                "cards",
                "card_id",
                "card_code",
                "card_name",
                parse_boolean("uniqueness"),
            ),
        ]
    )


@table(all_characters, key=["universe", "raw_id"])
def dim_characters(characters: DataFrame) -> DataFrame:
    """One row per character across all universes."""
    return characters.drop("has_special_abilities")


@table(all_characters, key=["universe", "raw_id"])
def fact_power_ratings(characters: DataFrame) -> DataFrame:
    """One power rating per character."""
    return characters.drop("character_source_id", "character_name").withColumns(
        {"normalized_power_score": F.lit(POWER_SCORE), "power_tier": F.lit(POWER_TIER)}
    )


def planet_source_id() -> Column:
    """Return a planet's `source_id` in the location dimension."""
    return F.concat(F.lit("pl_"), F.col("planet_id").cast("string")).alias("source_id")


@table(stg_planets, key=["source_id"])
def dim_locations(planets: DataFrame) -> DataFrame:
    """One row per planet or seed location."""
    planet_locations = planets.select(
        planet_source_id(),
        F.lit("saga").alias("universe"),
        F.col("planet_name").alias("location_name"),
        F.lit("Planet").alias("location_type"),
        "population",
        "diameter",
        "climate",
        "terrain",
    )
    locations = union_by_name(
        [
            planet_locations,
            create_inline_table(planets.sparkSession, SEED_LOCATIONS, LOCATION_SCHEMA),
        ]
    )
    location_key = surrogate_key("universe", "source_id").alias("location_key")
    return locations.select(
        "source_id", "universe", location_key, *planet_locations.columns[2:]
    )
