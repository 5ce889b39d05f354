"""Supplementary marts for both games, with gameplay attributes of moves, abilities, cards and factions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import (
    Compare,
    OneOf,
    RuleList,
    classify_by_band,
    classify_by_value,
    first_match,
    translate,
)
from lorehouse.functions.values import is_true
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import unnest
from lorehouse.plans.cards import is_type, popularity_score, with_pack
from lorehouse.plans.creature_types import dim_creature_types, fact_type_matchups
from lorehouse.plans.creatures import (
    bridge_creature_abilities,
    bridge_creature_moves,
    int_creatures,
)
from lorehouse.plans.labels import with_curated_labels
from lorehouse.plans.model import table
from lorehouse.plans.staging import (
    get_lookup_table,
    stg_cards,
    stg_lookups,
    stg_moves,
    stg_packs,
)

# Move accuracy classes, with thresholds in percent.
ACCURACY_CLASSES = [
    ("<", 50, "Very Inaccurate"),
    ("<", 70, "Inaccurate"),
    ("<", 85, "Moderate"),
    ("<", 95, "Accurate"),
    ("<", 100, "Very Accurate"),
    ("=", 100, "Perfect"),
]

# Rules that score a move from 1 to 9 based on its power and accuracy.
COMPETITIVE_SCORES = RuleList(
    [
        (9, Compare("power", ">", 100), Compare("accuracy", ">=", 90)),
        (8, Compare("power", ">=", 80), Compare("accuracy", ">=", 85)),
        (7, Compare("power", ">=", 70), Compare("accuracy", ">=", 80)),
        (6, Compare("power", ">=", 60), Compare("accuracy", ">=", 90)),
        (5, OneOf("damage_class", ["status"])),
        (4, Compare("power", "<", 60), Compare("accuracy", ">", 90)),
        (3, Compare("power", ">", 0), Compare("accuracy", "<", 80)),
        (2, Compare("power", "<", 40)),
    ],
    default=1,
)

# Dashboard display names for move learn methods.
LEARN_METHODS = {
    "level-up": "Level Up",
    "machine": "TM/HM",
    "egg": "Egg Move",
    "tutor": "Move Tutor",
    "evolution": "Evolution",
    "form-change": "Form Change",
}

# Maps each array column in `dim_creature_types` to its count column in `dim_type_traits`.
LIST_COUNT_COLUMNS = {
    "weaknesses": "weakness_count",
    "resistances": "resistance_count",
    "immunities": "immunity_count",
    "super_effective": "super_effective_count",
}
RELEVANCE_BY_MULTIPLIER = {2.0: "Moderate", 0.0: "Situational"}

# Popularity score override for cards curated as staples, regardless of pack.
STAPLE_POPULARITY = 95

# Card classifications by popularity score and by card type.
POPULARITY_TIERS = [
    (">=", 80, "Meta Defining"),
    (">=", 60, "Staple"),
    (">=", 40, "Playable"),
]
DECK_IMPACTS = [(">=", 75, "High Impact"), (">=", 50, "Medium Impact")]
CARD_TIMINGS = {
    "One-time": ["event", "operation"],
    "Permanent": ["asset", "resource", "hardware", "program", "upgrade"],
    "Defensive": ["ice"],
    "Objective": ["agenda"],
}
SIDE_NAMES = {"corp": "Corp", "runner": "Runner"}


@table(stg_moves, key=["move_id"])
def fact_move_ratings(moves: DataFrame) -> DataFrame:
    """One row per move, with its accuracy class, competitive score and rarity."""
    accuracy_class = F.when(F.isnull("accuracy"), "Always Hits").otherwise(
        classify_by_band("accuracy", ACCURACY_CLASSES, "Unknown")
    )
    return with_curated_labels(moves, "move", "rarity").select(
        "move_id",
        surrogate_key("move_id").alias("move_key"),
        "move_name",
        or_zero("pp").alias("pp"),
        or_zero("effect_chance").alias("effect_chance"),
        accuracy_class.alias("accuracy_class"),
        COMPETITIVE_SCORES.classify().alias("competitive_score"),
        "rarity",
    )


@table(bridge_creature_moves, key=["creature_id", "move_name"])
def bridge_move_learning(learned: DataFrame) -> DataFrame:
    """One row per creature and move, with the learn method's display name and natural and signature move flags."""
    is_natural = (F.col("level_learned_at") == 1) | (
        F.col("learn_method") == "evolution"
    )
    return learned.select(
        "creature_id",
        "move_name",
        translate("learn_method", LEARN_METHODS, "Other").alias("learn_method_type"),
        is_true(is_natural).alias("is_natural_move"),
        (F.col("move_priority") == "Signature").alias("is_signature_move"),
    )


@table(bridge_creature_abilities, key=["ability_name"])
def dim_ability_traits(holders: DataFrame) -> DataFrame:
    """One row per ability (case-insensitive), with its first generation, mostly-hidden flag and curated tier."""
    abilities = holders.groupBy(F.lower("ability_name").alias("ability_name")).agg(
        F.min("generation_number").alias("first_generation"),
        F.count_if("is_hidden").alias("hidden_count"),
        (2 * F.count_if("is_hidden") > F.count("*")).alias("is_mostly_hidden"),
    )
    return with_curated_labels(
        abilities, "ability", "tier", "effect_type", "battle_style", "primary_stat"
    )


@table(dim_creature_types, key=["type_name"])
def dim_type_traits(types: DataFrame) -> DataFrame:
    """One row per creature type, with its strength and weakness counts and curated categories."""
    return with_curated_labels(
        types.withColumn("code", F.col("type_name")),
        "creature_type",
        "category",
        "damage_category",
    ).select(
        "type_name",
        *[
            F.size(array_col).alias(count_col)
            for array_col, count_col in LIST_COUNT_COLUMNS.items()
        ],
        "category",
        "damage_category",
    )


@table(fact_type_matchups, int_creatures, key=["attacker_type", "defender_type"])
def fact_type_coverage(matchups: DataFrame, creatures: DataFrame) -> DataFrame:
    """One row per matchup, with attacker and defender creature counts and a coverage value.

    Counts include both primary and secondary types. A creature with the same type in both slots is counted once.
    """
    distinct_types = F.array_distinct(F.array("primary_type", "secondary_type"))
    type_counts = (
        unnest(creatures, distinct_types, "type_name").groupBy("type_name").count()
    )
    for side in ("attacker", "defender"):
        matchups = join_dimension(
            matchups,
            type_counts.toDF(f"{side}_type", f"{side}_creatures"),
            f"{side}_type",
        )
    multiplier = F.col("effectiveness")
    return matchups.fillna(0, ["attacker_creatures", "defender_creatures"]).select(
        "attacker_type",
        "defender_type",
        "effectiveness",
        "attacker_creatures",
        "defender_creatures",
        F.when(multiplier >= 2, multiplier * F.col("defender_creatures"))
        .otherwise(0)
        .alias("coverage_value"),
        translate(multiplier, RELEVANCE_BY_MULTIPLIER, "Low").alias(
            "competitive_relevance"
        ),
    )


@table(stg_cards, stg_packs, key=["card_id"])
def fact_card_standing(cards: DataFrame, packs: DataFrame) -> DataFrame:
    """One row per card, with its dimension keys, popularity tier and rotation status."""
    pool_rules = [
        (F.col("rotation") != "Current", "Rotated"),
        (F.isnull("cycle_code"), "Unknown"),
    ]
    score = F.when(F.col("renown") == "Staple", STAPLE_POPULARITY).otherwise(
        popularity_score()
    )
    impact_override = F.when(F.col("inclusion") == "Auto-include", F.col("inclusion"))
    return with_curated_labels(
        with_pack(cards, packs), "card", "rotation", "renown", "inclusion"
    ).select(
        "card_id",
        surrogate_key("faction_code").alias("faction_key"),
        surrogate_key("pack_code").alias("pack_key"),
        surrogate_key("side_code", "type_code").alias("card_type_key"),
        "cycle_code",
        classify_by_value("type_code", CARD_TIMINGS, "Other").alias("card_timing"),
        F.when(is_type("identity"), "High").otherwise("Standard").alias("power_level"),
        classify_by_band(score, POPULARITY_TIERS, "Niche").alias("popularity_tier"),
        F.coalesce(
            impact_override, classify_by_band(score, DECK_IMPACTS, "Low Impact")
        ).alias("deck_impact"),
        "rotation",
        first_match(pool_rules, "Standard").alias("pool_status"),
    )


@table(stg_lookups, key=["faction_code"])
def dim_faction_profiles(lookups: DataFrame) -> DataFrame:
    """One row per faction, with its side, play style and dashboard display attributes."""
    label_names = ["play_style", "meta_position", "iconic_identity", "release_class"]
    return with_curated_labels(
        get_lookup_table(lookups, "factions"), "faction", *label_names
    ).select(
        F.col("code").alias("faction_code"),
        F.col("name").alias("faction_name"),
        translate("side_code", SIDE_NAMES, "Unknown").alias("side_name"),
        "is_mini",
        *label_names,
        F.regexp_replace(F.coalesce("color", F.lit("000000")), r"\A#?", "#").alias(
            "color_hex"
        ),
        F.concat(F.lit("faction-"), "code").alias("css_class"),
        F.substring("name", 1, 1).alias("abbreviation"),
    )
