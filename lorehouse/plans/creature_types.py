"""Models for creature types and their matchups.

The attacking types are a lookup table that does not grow with the data. To pair every attacker
with every defender, creatures are first aggregated to their distinct types, and the attackers are
then exploded from a size-checked array literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import percentage
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import classify_by_band, first_match
from lorehouse.operators.constants import to_array_literal, row_count_subquery
from lorehouse.operators.ordering import with_row_numbers
from lorehouse.operators.reshape import unnest
from lorehouse.plans.creatures import int_creatures
from lorehouse.plans.model import table, view
from lorehouse.plans.staging import DAMAGE_LISTS, get_lookup_table, stg_lookups
from lorehouse.sources.scratch import materialize

# (multiplier, label) for each of an attacker's damage lists. The first list containing the defender applies.
DAMAGE_RELATIONS = {
    "no_damage_to": (0.0, "No effect"),
    "double_damage_to": (2.0, "Super effective"),
    "half_damage_to": (0.5, "Not very effective"),
}
NORMAL_DAMAGE = (1.0, "Normal effectiveness")

# Maps each defensive column to the attacker damage list it is derived from.
DEFENCES = {
    "weaknesses": "double_damage_to",
    "resistances": "half_damage_to",
    "immunities": "no_damage_to",
}

# Composite score weight per element of each array column.
POINTS_PER_ENTRY = {
    "resistances": 5,
    "immunities": 10,
    "weaknesses": -5,
    "super_effective": 3,
}

# Matchup importance tiers by number of defending creatures.
IMPORTANCE_BY_DEFENDERS = [(">", 60, "High"), (">", 30, "Medium")]

# Combined dual-type multipliers by label, excluding neutral damage (1).
COMBO_MULTIPLIERS = {
    "immune": 0,
    "double_resistant": 0.25,
    "resistant": 0.5,
    "weak": 2,
    "double_weak": 4,
}


@view(stg_lookups)
def attacking_types(lookups: DataFrame) -> DataFrame:
    """One row per creature type, with the defending types it deals zero, double and half damage to."""
    return get_lookup_table(lookups, "creature_types").select(
        F.col("code").alias("attacker_type"), *DAMAGE_LISTS
    )


def _damage_multiplier(defender_column: str) -> Column:
    cases = [
        (F.array_contains(relation, F.col(defender_column)), factor)
        for relation, (factor, _) in DAMAGE_RELATIONS.items()
    ]
    return first_match(cases, NORMAL_DAMAGE[0])


def _type_usage(creatures: DataFrame) -> DataFrame:
    """For each `type_name` in any slot, count the creatures that have it as their primary and as their secondary type."""
    return (
        unnest(creatures, "type_names", "type_name", "primary_type", "secondary_type")
        .groupBy("type_name")
        .agg(
            F.count_if(F.col("type_name") == F.col("primary_type")).alias(
                "num_primary"
            ),
            F.count_if(F.col("type_name") == F.col("secondary_type")).alias(
                "num_secondary"
            ),
        )
    )


@table(int_creatures, attacking_types, key=["type_name"])
def dim_creature_types(creatures: DataFrame, attackers: DataFrame) -> DataFrame:
    """One row per primary type, with its usage counts, strengths, weaknesses and composite score."""
    type_chart = to_array_literal(attackers)
    type_name = F.col("type_name")

    def get_attacker_types(relation: str) -> Column:
        return F.sort_array(
            F.filter(
                type_chart,
                lambda attacker: F.array_contains(attacker[relation], type_name),
            )["attacker_type"]
        )

    super_effective = F.flatten(
        F.filter(type_chart, lambda attacker: attacker["attacker_type"] == type_name)[
            "double_damage_to"
        ]
    )
    primary_types = materialize(_type_usage(creatures).filter(F.col("num_primary") > 0))
    enriched_types = with_row_numbers(primary_types, {"type_id": ["type_name"]}).select(
        "type_name",
        surrogate_key("type_name").alias("type_key"),
        "type_id",
        "num_primary",
        "num_secondary",
        (F.col("num_primary") + F.col("num_secondary")).alias("total_usage"),
        *[
            get_attacker_types(relation).alias(name)
            for name, relation in DEFENCES.items()
        ],
        super_effective.alias("super_effective"),
    )
    score = sum(F.size(name) * points for name, points in POINTS_PER_ENTRY.items())
    return enriched_types.withColumn("composite_score", score.cast("bigint"))


@table(int_creatures, attacking_types, key=["attacker_type", "defender_type"])
def fact_type_matchups(creatures: DataFrame, attackers: DataFrame) -> DataFrame:
    """One row per attacker and defender type pair, with the number of creatures whose primary type is the defender."""
    matchups = _type_usage(creatures).select(
        F.col("type_name").alias("defender_type"),
        F.nullif(F.col("num_primary"), F.lit(0)).alias("defender_count"),
        F.inline(to_array_literal(attackers)),
    )
    effectiveness = _damage_multiplier("defender_type")
    label_cases = [
        (effectiveness == factor, label) for factor, label in DAMAGE_RELATIONS.values()
    ]
    return matchups.select(
        "attacker_type",
        "defender_type",
        surrogate_key("attacker_type", "defender_type").alias("matchup_key"),
        effectiveness.alias("effectiveness"),
        first_match(label_cases, NORMAL_DAMAGE[1]).alias("effectiveness_category"),
        "defender_count",
        percentage("defender_count", row_count_subquery(creatures), 1).alias(
            "defender_percentage"
        ),
        classify_by_band("defender_count", IMPORTANCE_BY_DEFENDERS, "Low").alias(
            "strategic_importance"
        ),
    )


@view(int_creatures, attacking_types)
def dual_type_coverage(creatures: DataFrame, attackers: DataFrame) -> DataFrame:
    """One row per attacking type, summarizing its effectiveness against the dual-type combinations in the data."""
    combinations = creatures.groupBy("primary_type", "secondary_type").count()
    matchups = combinations.select("*", F.inline(to_array_literal(attackers)))
    combo_name = F.concat("primary_type", F.lit("/"), "secondary_type")
    multiplier = F.when(
        combo_name.isNotNull(),
        _damage_multiplier("primary_type") * _damage_multiplier("secondary_type"),
    )

    def get_top_combo(order_by: Column, is_eligible: Column) -> Column:
        return F.min_by(
            combo_name,
            F.when(is_eligible, F.struct(order_by, -F.col("count"), combo_name)),
        )

    coverage = matchups.groupBy("attacker_type").agg(
        *[
            F.count_if(multiplier == factor).alias(f"{label}_combos")
            for label, factor in COMBO_MULTIPLIERS.items()
        ],
        get_top_combo(-multiplier, multiplier >= 0).alias("most_vulnerable"),
        get_top_combo(multiplier, multiplier > 0).alias("most_resistant"),
    )
    return (
        attackers.select("attacker_type")
        .join(coverage, "attacker_type", "left")
        .fillna(0)
    )
