"""Denormalized wide tables that dashboards can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import classify_by_band
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import union_by_name
from lorehouse.plans.creatures import distinct_abilities, int_creatures
from lorehouse.plans.model import table, view
from lorehouse.plans.saga import dim_saga_characters
from lorehouse.plans.saga_links import listed_cast, with_homeworld
from lorehouse.plans.staging import stg_people, stg_planets
from lorehouse.quality.rules import NotNull
from lorehouse.quality.runner import Check

# Size class thresholds for each measure, in descending order.
SIZE_CLASSES = {
    "height": [(">", 200, "Tall"), (">=", 100, "Medium"), ("<", 100, "Short")],
    "weight": [(">", 100, "Heavy"), (">=", 50, "Medium"), ("<", 50, "Light")],
}
MEASURE_COLUMNS = {"height": "height_cm", "weight": "weight_kg"}


def _not_null_checks(model: str, *columns: str, severity: str = "error") -> list[Check]:
    return [
        Check(f"{model}_{column}_not_null", model, NotNull(column), severity)
        for column in columns
    ]


@table(
    stg_people,
    stg_planets,
    listed_cast,
    key=["people_id", "film_id"],
    checks=_not_null_checks("obt_saga", "people_id"),
)
def obt_saga(people: DataFrame, planets: DataFrame, cast: DataFrame) -> DataFrame:
    """One row per person and film, with homeworld attributes. A person with no films gets a single row."""
    homeworlds = planets.select(
        F.col("planet_id").alias("homeworld_id"),
        "planet_id",
        surrogate_key("planet_id").alias("planet_key"),
        "planet_name",
        "climate",
        "terrain",
        "population",
    )
    characters = join_dimension(
        people.withColumn("character_key", surrogate_key("people_id")),
        homeworlds,
        "homeworld_id",
    )
    # Union in people with no films and use an inner join: a left join cannot split a skewed people_id across tasks.
    unmatched_people = people.select("people_id").join(
        cast.select("people_id").distinct(), "people_id", "left_anti"
    )
    return join_dimension(
        union_by_name([cast, unmatched_people]), characters, "people_id", how="inner"
    ).select(
        "people_id",
        "film_id",
        "character_key",
        F.col("name").alias("character_name"),
        F.col("height").alias("height_cm"),
        F.col("mass").alias("mass_kg"),
        "gender",
        "hair_color",
        "eye_color",
        *homeworlds.columns[1:],
        "film_key",
        F.col("title").alias("film_title"),
        "episode_id",
        "director",
        "release_date",
    )


@table(
    int_creatures,
    key=["creature_id", "ability_name"],
    checks=_not_null_checks("obt_creatures", "creature_id"),
)
def obt_creatures(creatures: DataFrame) -> DataFrame:
    """One row per creature and ability. A creature with no abilities gets a single row."""
    return creatures.select(
        "creature_id",
        F.inline_outer(distinct_abilities()),
        "creature_key",
        "creature_name",
        "height_m",
        "weight_kg",
        "base_experience",
        "primary_type",
        "secondary_type",
        "total_base_stats",
        "base_stat_hp",
    )


def _conform_entities(people: DataFrame, creatures: DataFrame) -> DataFrame:
    """Union people and creatures in common units and add size classes. `people` must use the entity column names."""
    character_entities = people.withColumns(
        {
            "universe": F.lit("saga"),
            "entity_type": F.lit("character"),
            **{
                column: F.col(column).cast("double")
                for column in MEASURE_COLUMNS.values()
            },
        }
    )
    creature_entities = creatures.select(
        F.lit("creatures").alias("universe"),
        F.lit("creature").alias("entity_type"),
        F.col("creature_id").alias("entity_id"),
        F.col("creature_name").alias("entity_name"),
        (F.col("height") * 10.0).alias("height_cm"),
        "weight_kg",
        F.col("primary_type").alias("species"),
    )
    category_columns = {
        f"{measure}_category": classify_by_band(
            column, SIZE_CLASSES[measure], "Unknown"
        )
        for measure, column in MEASURE_COLUMNS.items()
    }
    return union_by_name([character_entities, creature_entities]).withColumns(
        category_columns
    )


_PERSON_TO_ENTITY_COLUMNS = {
    "people_id": "entity_id",
    "name": "entity_name",
    "height": "height_cm",
    "mass": "weight_kg",
    "homeworld_name": "origin_location",
}


@view(stg_people, int_creatures)
def entity_sizes(people: DataFrame, creatures: DataFrame) -> DataFrame:
    """Build the part of `obt_all_universes` that does not depend on planets or films."""
    return _conform_entities(
        people.withColumnsRenamed(_PERSON_TO_ENTITY_COLUMNS), creatures
    )


@view(stg_people, stg_planets, int_creatures)
def entity_profiles(
    people: DataFrame, planets: DataFrame, creatures: DataFrame
) -> DataFrame:
    """Build the part of `obt_all_universes` that does not depend on films."""
    return entity_sizes(with_homeworld(people, planets), creatures)


@table(
    dim_saga_characters,
    int_creatures,
    key=["universe", "entity_id"],
    checks=_not_null_checks(
        "obt_all_universes", "universe", "entity_id", "entity_name", severity="warn"
    ),
)
def obt_all_universes(characters: DataFrame, creatures: DataFrame) -> DataFrame:
    """One row per person and per creature, in common units."""
    people = characters.withColumnsRenamed(
        {
            "people_id": "entity_id",
            "character_name": "entity_name",
            "mass_kg": "weight_kg",
            "homeworld_name": "origin_location",
            "film_appearances": "appears_in",
        }
    )
    return _conform_entities(people, creatures).select(
        "universe",
        "entity_id",
        surrogate_key("entity_id").alias("entity_key"),
        "entity_name",
        "entity_type",
        "gender",
        "height_cm",
        "weight_kg",
        "origin_location",
        "species",
        "appears_in",
        "height_category",
        "weight_category",
    )
