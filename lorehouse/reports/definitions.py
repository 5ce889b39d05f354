"""Report definitions, implemented as views over the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero, percentage, rounded_mean
from lorehouse.functions.rules import classify_by_band, first_match
from lorehouse.operators.ordering import top
from lorehouse.operators.reshape import pivot, union_by_name
from lorehouse.plans.conformed import (
    UNIVERSES,
    dim_characters,
    dim_locations,
    fact_power_ratings,
    planet_source_id,
)
from lorehouse.plans.craft import fact_starships
from lorehouse.plans.creatures import int_creatures
from lorehouse.plans.model import view
from lorehouse.plans.saga_links import int_film_characters
from lorehouse.plans.saga_traits import bridge_character_roles, dim_film_traits
from lorehouse.plans.staging import BATTLE_STATS, stg_craft, stg_films, stg_planets
from lorehouse.plans.wide import MEASURE_COLUMNS, SIZE_CLASSES, obt_all_universes
from lorehouse.sources.tables import create_inline_table

# IDs of the saga's main characters.
MAJOR_CHARACTER_IDS = (1, 2, 3, 4, 5, 10, 11, 13)
CAST_ROLES = ("major", "notable", "minor")
LOCATION_TYPES = ("Planet", "Region", "Megacity", "Colony")


def mean_size(column: str) -> Column:
    """Average a height or weight column to one decimal place, summing in tenths to keep the sum exact."""
    return rounded_mean(F.col(column).cast("decimal(21,1)") * 10, places=1, per_unit=10)


@view(int_film_characters, stg_films, stg_craft, dim_locations, fact_power_ratings)
def headline_counts(
    cast: DataFrame,
    films: DataFrame,
    craft: DataFrame,
    locations: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Compute the headline dashboard counts with a single scan of each input."""

    def aggregate_counts(
        df: DataFrame, conditions: dict[tuple[str, str], Column]
    ) -> DataFrame:
        count_structs = [
            F.struct(
                F.lit(report).alias("report"),
                F.lit(label).alias("label"),
                F.count_if(condition).alias("total"),
            )
            for (report, label), condition in conditions.items()
        ]
        return df.agg(F.array(*count_structs).alias("lines")).select(F.inline("lines"))

    universe, kind = F.col("universe"), F.col("kind")
    ability_conditions = {
        ("special_abilities", name): (universe == name) & F.col("has_special_abilities")
        for name in UNIVERSES
    }
    creature_conditions = {
        (report, "creatures"): universe == "creatures"
        for report in ("appearances", "catalogue")
    }
    return union_by_name(
        [
            aggregate_counts(cast, {("appearances", "saga"): F.lit(True)}),
            aggregate_counts(films, {("catalogue", "saga"): F.lit(True)}),
            aggregate_counts(
                craft,
                {
                    ("craft", "Starships"): kind == "starship",
                    ("craft", "Vehicles"): kind == "vehicle",
                },
            ),
            aggregate_counts(
                locations,
                {
                    ("locations", name): F.col("location_type") == name
                    for name in LOCATION_TYPES
                },
            ),
            aggregate_counts(ratings, creature_conditions | ability_conditions),
        ]
    )


@view(dim_characters)
def name_lengths(characters: DataFrame) -> DataFrame:
    """Count characters by universe and name length."""
    grouped = characters.groupBy(
        "universe", F.length("character_name").alias("name_length")
    )
    return grouped.agg(F.count("*").alias("character_count"))


@view(stg_films, int_film_characters)
def characters_per_film(films: DataFrame, cast: DataFrame) -> DataFrame:
    """Count the major, notable and minor characters in each film."""
    role = first_match(
        [
            (F.col("people_id").isin(*MAJOR_CHARACTER_IDS), "major"),
            (F.isnotnull("birth_year"), "notable"),
        ],
        "minor",
    )
    role_counts_df = pivot(
        cast.withColumn("role", role),
        ["film_id"],
        "role",
        CAST_ROLES,
        suffix="_characters",
    )
    count_columns = {name: or_zero(name) for name in role_counts_df.columns[1:]}
    return films.join(role_counts_df, "film_id", "left").select(
        "film_id",
        F.col("title").alias("film_title"),
        "episode_id",
        sum(count_columns.values()).alias("character_count"),
        *[column.alias(name) for name, column in count_columns.items()],
    )


@view(fact_starships)
def notable_ships(starships: DataFrame, count: int = 20) -> DataFrame:
    """Return the top starships by film count, breaking ties by descending length with nulls first."""
    report_df = starships.select(
        "starship_id",
        "starship_name",
        "manufacturer",
        "starship_class",
        "length_m",
        "cost_credits",
        "film_count",
    )
    return top(
        report_df,
        count,
        F.desc("film_count"),
        F.desc_nulls_first("length_m"),
        "starship_id",
    )


@view(fact_starships)
def starship_groups(starships: DataFrame) -> DataFrame:
    """Compute starship counts and averages per class and per manufacturer."""
    group_columns = [F.col("starship_class").alias("class"), "manufacturer"]
    return (
        starships.unpivot(
            ["length_m", "cost_credits", "film_count"],
            group_columns,
            "group_kind",
            "group_value",
        )
        .groupBy("group_kind", "group_value")
        .agg(
            F.count("*").alias("ship_count"),
            F.avg("length_m").alias("avg_length"),
            F.avg("cost_credits").alias("avg_cost"),
            F.avg("film_count").alias("avg_film_appearances"),
        )
    )


def unpivot_sizes(entities: DataFrame) -> DataFrame:
    """Unpivot each entity's height and weight into (`measure`, `value`) rows, dropping null values."""
    measures = [
        F.col(column).alias(measure) for measure, column in MEASURE_COLUMNS.items()
    ]
    return entities.unpivot(["universe"], measures, "measure", "value").filter(
        F.isnotnull("value")
    )


@view(obt_all_universes)
def size_comparison(entities: DataFrame) -> DataFrame:
    """Compute height and weight statistics by universe and size class."""

    def classify_size(measure: str) -> Column:
        bands = [
            (
                operator,
                bound,
                F.struct(
                    F.lit(label).alias("category"),
                    F.lit(sort_order).alias("category_order"),
                ),
            )
            for sort_order, (operator, bound, label) in enumerate(
                SIZE_CLASSES[measure], start=1
            )
        ]
        return classify_by_band("value", bands)

    size_class = first_match(
        (F.col("measure") == measure, classify_size(measure))
        for measure in SIZE_CLASSES
    )
    return (
        unpivot_sizes(entities)
        .withColumn("class", size_class)
        .groupBy("universe", "measure", "class.category", "class.category_order")
        .agg(
            F.count("*").alias("entity_count"),
            mean_size("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


@view(obt_all_universes)
def largest_entities(entities: DataFrame, count: int = 20) -> DataFrame:
    """Return the tallest entities across all universes, breaking ties by descending weight."""
    report_df = entities.filter(
        F.isnotnull("height_cm") | F.isnotnull("weight_kg")
    ).select(
        "universe",
        "entity_id",
        "entity_name",
        "height_cm",
        "weight_kg",
        "species",
        "origin_location",
    )
    return top(
        report_df,
        count,
        or_zero("height_cm").desc(),
        or_zero("weight_kg").desc(),
        "universe",
        "entity_id",
    )


@view(obt_all_universes)
def universe_distribution(entities: DataFrame) -> DataFrame:
    """Compute the entity count, average height and weight, and non-null attribute counts per universe."""
    return entities.groupBy("universe").agg(
        F.count("*").alias("total_entities"),
        mean_size("height_cm").alias("avg_height_cm"),
        mean_size("weight_kg").alias("avg_weight_kg"),
        F.count("gender").alias("with_gender"),
        F.count("species").alias("with_species"),
        F.count("origin_location").alias("with_origin"),
    )


@view(int_creatures)
def creature_type_stats(creatures: DataFrame) -> DataFrame:
    """Compute average battle stats by primary type, excluding nulls and zeros from the averages."""

    def average_nonzero(stat: str) -> Column:
        return or_zero(rounded_mean(F.nullif(F.col(stat), F.lit(0)), places=1))

    return creatures.groupBy("primary_type").agg(
        F.count("*").alias("creature_count"),
        *[average_nonzero(stat).alias(f"avg_{stat}") for stat in BATTLE_STATS],
        average_nonzero("total_base_stats").alias("avg_total_stats"),
        F.min("total_base_stats").alias("min_total_stats"),
        F.max("total_base_stats").alias("max_total_stats"),
    )


@view(int_creatures)
def top_creatures(creatures: DataFrame, count: int = 20) -> DataFrame:
    """Return the top creatures by total base stats."""
    report_df = creatures.select(
        "creature_id",
        "creature_name",
        "primary_type",
        "secondary_type",
        *[or_zero(stat).alias(stat) for stat in ("hp", "attack", "defense", "speed")],
        F.col("total_base_stats").alias("total_stats"),
    )
    return top(
        report_df, count, F.desc_nulls_last("total_stats"), "creature_id"
    ).filter(F.isnotnull("total_stats"))


@view(dim_locations)
def populated_locations(locations: DataFrame, count: int = 15) -> DataFrame:
    """Return the top locations by population."""
    report_df = locations.filter(F.isnotnull("population")).select(
        "source_id",
        "universe",
        "location_name",
        "location_type",
        F.col("population").alias("population_count"),
    )
    return top(report_df, count, F.desc("population_count"), "source_id")


@view(dim_characters, dim_locations)
def universe_stats(characters: DataFrame, locations: DataFrame) -> DataFrame:
    """Count characters and locations per universe, including zero counts."""
    dfs_by_type = {"Characters": characters, "Locations": locations}
    zero_counts = [
        (universe, entity_type, 0)
        for universe in UNIVERSES
        for entity_type in dfs_by_type
    ]
    dfs = [
        create_inline_table(
            characters.sparkSession,
            zero_counts,
            "universe string, entity_type string, rows int",
        )
    ]
    for entity_type, df in dfs_by_type.items():
        dfs.append(
            df.select(
                "universe",
                F.lit(entity_type).alias("entity_type"),
                F.lit(1).alias("rows"),
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("universe", "entity_type")
        .agg(F.sum("rows").alias("entity_count"))
    )


@view(universe_stats)
def universe_summary(stats: DataFrame) -> DataFrame:
    """Pivot to one row per universe, with character, location and total counts."""
    counts_df = pivot(
        stats,
        ["universe"],
        "entity_type",
        ["Characters", "Locations"],
        then=F.col("entity_count"),
    )
    return counts_df.withColumn(
        "total_entities", F.col("characters") + F.col("locations")
    )


@view(fact_power_ratings)
def power_ratings(ratings: DataFrame) -> DataFrame:
    """Compute each universe's average power score and its character counts with and without special abilities."""
    has_special_abilities = F.col("has_special_abilities")
    return ratings.groupBy("universe").agg(
        F.avg("normalized_power_score").alias("avg_power_score"),
        F.count("*").alias("character_count"),
        F.count_if(has_special_abilities).alias("with_special_abilities"),
        F.count_if(~has_special_abilities).alias("without_special_abilities"),
    )


@view(dim_locations)
def location_types(locations: DataFrame) -> DataFrame:
    """Count locations by universe and location type."""
    return locations.groupBy("universe", "location_type").agg(
        F.count("*").alias("location_count")
    )


@view(dim_locations, stg_planets)
def location_details(locations: DataFrame, planets: DataFrame) -> DataFrame:
    """Enrich locations with gravity, rotation and orbital periods, and surface water (null for non-planets)."""
    planet_attributes = planets.select(
        planet_source_id(),
        "gravity",
        "rotation_period",
        "orbital_period",
        "surface_water",
    )
    return locations.join(planet_attributes, "source_id", "left")


@view(dim_film_traits, bridge_character_roles)
def film_timeline(films: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each film with its production credits, era, and character counts by narrative role."""
    significance = F.col("film_significance")
    alignment = F.col("alignment")
    conditions = {
        "character_count": F.lit(True),
        "crucial_characters": significance == "Crucial",
        "significant_characters": significance == "Significant",
        "important_characters": significance == "Important",
        "heroes": alignment == "Hero",
        "villains": alignment == "Villain",
        "gifted": F.col("is_gifted"),
    }
    role_counts_df = roles.groupBy("film_id").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    report_df = (
        films.drop("film_importance", "opening_crawl")
        .join(role_counts_df, "film_id", "left")
        .fillna(0, list(conditions))
    )
    return report_df.withColumn(
        "gifted_percentage", or_zero(percentage("gifted", "character_count", 1))
    )
