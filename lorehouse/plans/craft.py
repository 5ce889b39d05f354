"""Models for the saga's starships and vehicles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import safe_add
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import (
    Compare,
    Contains,
    OneOf,
    RuleList,
    classify_by_band,
    classify_by_keyword,
    first_match,
    translate,
)
from lorehouse.functions.text import format_amount
from lorehouse.plans.model import table, view
from lorehouse.plans.saga_links import int_film_craft, with_film_count, with_films
from lorehouse.plans.staging import CRAFT_KINDS, stg_craft

# Purpose classification rules for each kind of craft, based on class and name.
PURPOSES = {
    "starship": RuleList(
        [
            ("Military", OneOf("craft_class", ["corvette", "frigate", "dreadnought"])),
            ("Commercial", OneOf("craft_class", ["transport", "freighter", "yacht"])),
            ("Commercial", Contains("craft_name", ["transport"])),
            (
                "Starfighter",
                OneOf("craft_class", ["starfighter", "bomber", "assault ship"]),
            ),
            ("Starfighter", Contains("craft_name", ["fighter"])),
        ],
        default="Other",
    ),
    "vehicle": RuleList(
        [
            (
                "Military",
                Contains("craft_class", ["walker", "tank", "fighter", "bomber"]),
            ),
            ("Transport", Contains("craft_class", ["transport"])),
            (
                "Military",
                Contains("craft_class", ["speeder"]),
                Contains("craft_name", ["military"]),
            ),
            ("Civilian", Contains("craft_class", ["speeder"])),
            ("Transport", Contains("craft_class", ["shuttle"])),
            ("Leisure/Luxury", Contains("craft_class", ["barge", "yacht"])),
            ("Industrial", Contains("craft_class", ["crawler", "digger"])),
        ],
        default="Multipurpose",
    ),
}

# Size classes by length in metres. Not defined for starships.
SIZES_BY_LENGTH = {
    "vehicle": RuleList(
        [
            ("Massive", Compare("length_m", ">", 100)),
            ("Large", Compare("length_m", ">", 20)),
            ("Medium", Compare("length_m", ">", 10)),
            ("Small", Compare("length_m", ">", 5)),
        ],
        default="Tiny",
    )
}

# Coarser categories for the vehicle dimension, matched by keywords in the vehicle's class.
VEHICLE_SIZES = {
    "Very Large": ["walker"],
    "Large": ["transport"],
    "Medium": ["speeder"],
    "Small": ["bike", "pod"],
}
VEHICLE_PURPOSES = {
    "Military": ["combat", "assault", "walker", "fighter"],
    "Transport": ["transport", "cargo"],
    "Civilian": ["speeder"],
}
MILITARY_RATINGS = {"Very Large": 8, "Large": 7, "Medium": 6, "Small": 5}

# Starship scoring: the base score, the maximum score, and the classes eligible for the larger size bonus.
BASE_SCORE = 50.0
TOP_SCORE = 100.0
CAPITAL_SHIP_CLASSES = ("Dreadnought", "Battlecruiser")


def filter_by_kind(craft: DataFrame, kind: str) -> DataFrame:
    """Filter craft to one kind: "starship" or "vehicle"."""
    return craft.filter(F.col("kind") == kind)


@view(stg_craft)
def craft_classes(
    craft: DataFrame,
    purposes: Mapping[str, RuleList] = PURPOSES,
    sizes: Mapping[str, RuleList] = SIZES_BY_LENGTH,
) -> DataFrame:
    """Classify each craft's purpose and size using the rules for its kind. Kinds without rules get null."""

    def classify_by_kind(rules_by_kind: Mapping[str, RuleList]) -> Column:
        cases = [
            (F.col("kind") == kind, rules.classify())
            for kind, rules in rules_by_kind.items()
        ]
        return first_match(cases).cast("string")

    return craft.filter(F.col("kind").isin(*CRAFT_KINDS)).select(
        "craft_id",
        "kind",
        classify_by_kind(purposes).alias("purpose"),
        classify_by_kind(sizes).alias("size_class"),
    )


@table(stg_craft, int_film_craft, key=["vehicle_id"])
def dim_vehicles(craft: DataFrame, film_craft: DataFrame) -> DataFrame:
    """One row per vehicle, with its film appearances and the size, purpose and rating derived from its class."""
    vehicles = with_films(
        filter_by_kind(craft, "vehicle"),
        filter_by_kind(film_craft, "vehicle"),
        "craft_id",
    ).select(
        F.col("craft_id").alias("vehicle_id"),
        surrogate_key("craft_id").alias("vehicle_key"),
        F.col("craft_name").alias("vehicle_name"),
        "film_count",
        "film_appearances",
        classify_by_keyword(F.lower("craft_class"), VEHICLE_SIZES, "Medium").alias(
            "vehicle_size"
        ),
        classify_by_keyword(
            F.lower("craft_class"), VEHICLE_PURPOSES, "Multipurpose"
        ).alias("vehicle_purpose"),
    )
    ratings = {"Military": translate("vehicle_size", MILITARY_RATINGS), "Transport": 5}
    return vehicles.withColumn(
        "effectiveness_rating", translate("vehicle_purpose", ratings, 3)
    )


def _starship_measures() -> list[Column | str]:
    return [
        F.col("craft_id").alias("starship_id"),
        surrogate_key("craft_id").alias("starship_key"),
        F.col("craft_name").alias("starship_name"),
        "manufacturer",
        F.col("craft_class").alias("starship_class"),
        F.col("cost_in_credits").alias("cost_credits"),
        "length_m",
        F.col("hyperdrive_rating").alias("hyperdrive"),
        "mglt",
        "max_speed",
        "film_count",
    ]


@table(stg_craft, int_film_craft, key=["starship_id"])
def fact_starships(craft: DataFrame, film_craft: DataFrame) -> DataFrame:
    """One row per starship, with its measures and film appearances."""
    starships = with_films(
        filter_by_kind(craft, "starship"),
        filter_by_kind(film_craft, "starship"),
        "craft_id",
    )
    return starships.select(*_starship_measures(), "film_appearances")


@view(stg_craft, int_film_craft)
def starship_measures(craft: DataFrame, film_craft: DataFrame) -> DataFrame:
    """Like `fact_starships`, but without aggregating film titles into `film_appearances`."""
    starships = with_film_count(
        filter_by_kind(craft, "starship"),
        filter_by_kind(film_craft, "starship"),
        "craft_id",
    )
    return starships.select(*_starship_measures())


@view(stg_craft)
def starship_scores(craft: DataFrame) -> DataFrame:
    """One row per starship, with its effectiveness score (base plus bonuses, capped) and formatted cost."""
    mglt, length = F.col("mglt"), F.col("length_m")
    speed_bonus = first_match(
        [(mglt > 0, F.least(mglt / 5, F.lit(20))), (F.col("max_speed") > 1000, 10)]
    )
    hyperdrive_bonus = classify_by_band(
        "hyperdrive_rating", [("<=", 0, 0), ("<=", 1, 20), ("<=", 2, 10)]
    )
    size_bonus = first_match(
        [
            ((length > 1000) & F.col("craft_class").isin(*CAPITAL_SHIP_CLASSES), 20),
            (length > 500, 10),
        ]
    )
    cargo_bonus = F.when(F.col("cargo_capacity") > 1_000_000, 10)
    score = F.least(
        safe_add(
            F.lit(BASE_SCORE), speed_bonus, hyperdrive_bonus, size_bonus, cargo_bonus
        ),
        F.lit(TOP_SCORE),
    )
    return filter_by_kind(craft, "starship").select(
        F.col("craft_id").alias("starship_id"),
        F.when(F.isnull("craft_class"), BASE_SCORE)
        .otherwise(score)
        .alias("effectiveness_score"),
        format_amount(F.col("exact_cost"), "credits").alias("cost_formatted"),
    )
