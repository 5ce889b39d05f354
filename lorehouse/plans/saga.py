"""Dimension and fact tables for the saga's characters, films, planets and species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero, percentage, rounded_ratio, safe_add
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import (
    classify_by_band,
    classify_by_keyword,
    classify_by_value,
    contains_any,
    first_match,
)
from lorehouse.operators.joins import count_distinct_members
from lorehouse.operators.reshape import pivot, unnest
from lorehouse.plans.model import table
from lorehouse.plans.saga_links import (
    FILM_COLUMNS,
    bridge_film_links,
    int_film_characters,
    int_film_craft,
    int_film_lists,
    listed_cast,
    with_films,
    with_homeworld,
)
from lorehouse.plans.staging import (
    TRILOGIES,
    stg_films,
    stg_people,
    stg_planets,
    stg_species,
)

LINK_TYPES = ("character", "planet", "species", "starship", "vehicle")

# Cast size bands by character count.
CAST_SIZES = [("<=", 10, "Small Cast"), ("<=", 25, "Medium Cast")]

# The approximation of pi used by the published population densities.
DENSITY_PI = 3.14159

# Planet size bands by diameter in km, and climate categories by keyword.
PLANET_SIZES = [
    (">", 15000, "Very Large"),
    (">", 10000, "Large"),
    (">", 5000, "Medium"),
    (">", 0, "Small"),
]
CLIMATES = {
    "Temperate": ["temperate"],
    "Tropical": ["tropical"],
    "Arid": ["arid", "desert"],
    "Frozen": ["frozen", "ice", "frigid"],
    "Humid": ["humid", "moist"],
    "Swampy": ["murky", "swamp"],
}

# Species bands by average height in cm, lifespan in years and film count.
SPECIES_SIZES = [(">", 200, "Tall"), (">=", 150, "Medium"), (">", 0, "Short")]
LIFESPANS = [
    (">", 500, "Very Long-Lived"),
    (">", 150, "Long-Lived"),
    (">", 70, "Standard"),
    (">", 0, "Short-Lived"),
]
IMPORTANCE_BY_FILMS = [
    (">=", 3, "Major"),
    ("=", 2, "Significant"),
    ("=", 1, "Featured"),
]


@table(stg_people, stg_planets, listed_cast, key=["people_id"])
def dim_saga_characters(
    people: DataFrame, planets: DataFrame, cast: DataFrame
) -> DataFrame:
    """One row per person, with their homeworld, film appearances and importance tier."""
    is_notable = (F.col("film_count") >= 3) | F.isnotnull("birth_year")
    return with_films(with_homeworld(people, planets), cast, "people_id").select(
        "people_id",
        surrogate_key("people_id").alias("character_key"),
        F.col("name").alias("character_name"),
        F.col("height").alias("height_cm"),
        F.col("mass").alias("mass_kg"),
        "gender",
        "homeworld_name",
        "film_count",
        "film_appearances",
        F.when(is_notable, "Notable").otherwise("Minor").alias("importance_tier"),
    )


@table(stg_films, bridge_film_links, key=["film_id"])
def dim_films(films: DataFrame, links: DataFrame) -> DataFrame:
    """One row per film, with counts of linked entities by type, excluding orphaned references."""
    count_columns = [f"{link_type}_count" for link_type in LINK_TYPES]
    link_counts = pivot(links, ["film_id"], "link_type", LINK_TYPES, suffix="_count")
    films_with_counts = (
        films.drop(*count_columns)
        .join(link_counts, "film_id", "left")
        .fillna(0, count_columns)
    )
    return films_with_counts.select(
        "film_id",
        surrogate_key("film_id").alias("film_key"),
        F.col("title").alias("film_title"),
        "episode_id",
        F.year("release_date").alias("release_year"),
        *count_columns,
        safe_add(*count_columns).alias("total_entity_count"),
        classify_by_value("episode_id", TRILOGIES, "Anthology Films").alias(
            "film_saga"
        ),
        classify_by_band("character_count", CAST_SIZES, "Large Cast").alias(
            "cast_size_category"
        ),
    )


@table(stg_films, int_film_characters, int_film_craft, key=["film_id"])
def fact_films(films: DataFrame, cast: DataFrame, film_craft: DataFrame) -> DataFrame:
    """One row per film, with character counts by gender and the craft-to-character ratio."""
    gender = F.col("gender")
    gender_counts = cast.groupBy("film_id").agg(
        F.count("*").alias("character_count"),
        F.count_if(gender == "male").alias("male_count"),
        F.count_if(gender == "female").alias("female_count"),
        F.count_if(~gender.isin("male", "female")).alias("other_count"),
    )
    craft_counts = film_craft.groupBy("film_id").agg(F.count("*").alias("craft_count"))
    counts = (
        films.select("film_id")
        .join(gender_counts, "film_id", "left")
        .join(craft_counts, "film_id", "left")
        .fillna(0)
    )
    return counts.select(
        "film_id",
        surrogate_key("film_id").alias("film_key"),
        "character_count",
        "male_count",
        "female_count",
        "other_count",
        or_zero(percentage("female_count", "character_count", 1)).alias(
            "female_percentage"
        ),
        "craft_count",
        or_zero(rounded_ratio("craft_count", "character_count", 2)).alias(
            "craft_character_ratio"
        ),
    )


@table(stg_planets, stg_people, int_film_lists, key=["planet_id"])
def dim_planets(planets: DataFrame, people: DataFrame, films: DataFrame) -> DataFrame:
    """One row per planet, with its resident count, film appearances, and size and climate categories."""
    resident_counts = people.groupBy(F.col("homeworld_id").alias("planet_id")).agg(
        F.count("*").alias("character_count")
    )
    appearances = unnest(films, "planet_ids", "planet_id", *FILM_COLUMNS)
    population = F.col("population")
    diameter = F.col("diameter")
    climate = F.lower("climate")
    climate_class = classify_by_keyword(climate, CLIMATES, "Other")
    habitability_rules = [
        ((climate_class == "Temperate") & (F.col("surface_water") > 0), "High"),
        (~contains_any(climate, "frozen", "arid"), "Medium"),
    ]
    density = F.when(
        (population > 0) & (diameter > 0),
        population / (DENSITY_PI * F.pow(diameter, 2)),
    )
    return with_films(
        planets.join(resident_counts, "planet_id", "left"), appearances, "planet_id"
    ).select(
        "planet_id",
        surrogate_key("planet_id").alias("planet_key"),
        "planet_name",
        or_zero("character_count").alias("character_count"),
        "film_count",
        "film_appearances",
        density.alias("population_density"),
        classify_by_band(diameter, PLANET_SIZES, "Unknown").alias("size_class"),
        climate_class.alias("climate_class"),
        first_match(habitability_rules, "Low").alias("habitability"),
    )


@table(stg_species, stg_people, int_film_lists, int_film_characters, key=["species_id"])
def dim_species(
    species: DataFrame, people: DataFrame, films: DataFrame, cast: DataFrame
) -> DataFrame:
    """One row per species, with counts of its members, its films and the distinct characters in those films."""
    members = unnest(species, "member_ids", "people_id", "species_id").join(
        people, "people_id", "left_semi"
    )
    appearances = unnest(films, "species_ids", "species_id", "film_id")
    species_with_counts = (
        species.join(
            members.groupBy("species_id").agg(F.count("*").alias("member_count")),
            "species_id",
            "left",
        )
        .join(
            appearances.groupBy("species_id").agg(F.count("*").alias("film_count")),
            "species_id",
            "left",
        )
        .join(
            count_distinct_members(
                appearances, cast, "film_id", "people_id", "costar_count"
            ),
            "species_id",
            "left",
        )
    )
    return species_with_counts.select(
        "species_id",
        surrogate_key("species_id").alias("species_key"),
        "species_name",
        surrogate_key("homeworld_id").alias("homeworld_key"),
        *[
            or_zero(column).alias(column)
            for column in ("member_count", "film_count", "costar_count")
        ],
        classify_by_band("average_height", SPECIES_SIZES, "Unknown").alias(
            "size_class"
        ),
        classify_by_band("average_lifespan", LIFESPANS, "Unknown").alias(
            "longevity_class"
        ),
        classify_by_band("film_count", IMPORTANCE_BY_FILMS, "Minor").alias(
            "narrative_importance"
        ),
    )
