"""Creature game models: creatures, stats, abilities and moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero, rounded_ratio
from lorehouse.functions.arrays import first_of_each
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import classify_by_band, classify_by_keyword, first_match
from lorehouse.functions.values import is_true
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.ordering import with_percent_ranks, with_row_numbers
from lorehouse.operators.reshape import unnest
from lorehouse.plans.model import table, view
from lorehouse.plans.staging import BATTLE_STATS, stg_creatures, stg_moves
from lorehouse.sources.scratch import materialize

# Thresholds on total base stats for the stat class and evolution level.
STAT_CLASSES = [(">=", 580, "Elite"), (">=", 500, "Strong"), (">=", 420, "Average")]
EVOLUTION_LEVELS = [("<", 350, 1), ("<", 470, 2)]
TOP_EVOLUTION_LEVEL = 3

# A stat difference must exceed this margin to count as a bias.
STAT_BIAS_MARGIN = 20

# The published rarity labels increase with usage, so the most common abilities are "Ultra Rare".
RARITIES = [
    (">=", 0.95, "Ultra Rare"),
    (">=", 0.8, "Very Rare"),
    (">=", 0.6, "Rare"),
    (">=", 0.4, "Uncommon"),
    (">=", 0.2, "Common"),
]

# Move categories by effect text keyword and by power.
EFFECT_KEYWORDS = {
    "Stat Boost": ["boost", "raise", "increase"],
    "Stat Reduction": ["lower", "decrease", "reduce"],
    "Paralyze": ["paralyze"],
    "Burn": ["burn"],
    "Poison": ["poison", "toxic"],
    "Sleep": ["sleep"],
    "Freeze": ["freeze"],
    "Confusion": ["confus"],
    "Flinch": ["flinch"],
    "Trap": ["trap"],
    "Healing": ["heal", "restore"],
    "Protection": ["protect"],
    "Critical Hit": ["critical"],
    "Priority": ["priority"],
}
POWER_CLASSES = [
    ("=", 0, "Status"),
    ("<", 40, "Weak"),
    ("<", 70, "Medium"),
    ("<", 90, "Strong"),
    ("<", 110, "Very Strong"),
]


def is_fabled() -> Column:
    """Return whether a creature is legendary or mythical."""
    return F.col("is_legendary") | F.col("is_mythical")


def distinct_abilities() -> Column:
    """Deduplicate a creature's abilities by name, keeping the first occurrence."""
    return first_of_each("abilities", lambda ability: ability["ability_name"])


def classify_stat_bias(
    stat_diff: Column, positive_label: str, negative_label: str, level: str
) -> Column:
    """Label a stat difference by its sign, or with the neutral label `level` if it is within the margin."""
    return classify_by_band(
        stat_diff,
        [
            (">", STAT_BIAS_MARGIN, positive_label),
            ("<", -STAT_BIAS_MARGIN, negative_label),
        ],
        level,
    )


@table(stg_creatures, key=["creature_id"])
def int_creatures(creatures: DataFrame) -> DataFrame:
    """Staged creatures without the large moves array, materialized so the JSON is parsed only once."""
    return creatures.drop("moves").withColumns(
        {
            "creature_key": surrogate_key("creature_id"),
            "height_m": F.col("height") / 10,
            "weight_kg": F.col("weight") / 10,
        }
    )


@table(int_creatures, key=["creature_id"])
def fact_creatures(creatures: DataFrame) -> DataFrame:
    """One row per creature, with its types, size, stat totals and species flags."""
    return creatures.select(
        "creature_id",
        "creature_key",
        "creature_name",
        "primary_type",
        "secondary_type",
        surrogate_key("primary_type").alias("primary_type_key"),
        surrogate_key("secondary_type").alias("secondary_type_key"),
        "height_m",
        "weight_kg",
        F.col("base_experience").alias("base_xp"),
        "base_stat_hp",
        "total_base_stats",
        "generation_number",
        "is_legendary",
        "is_mythical",
    )


@table(int_creatures, key=["creature_id"])
def fact_creature_stats(creatures: DataFrame) -> DataFrame:
    """One row per creature, with its six battle stats and derived classifications."""
    stats = creatures.select(
        "creature_id",
        *[
            F.when(F.isnotnull("total_base_stats"), or_zero(stat)).alias(stat)
            for stat in BATTLE_STATS
        ],
        "total_base_stats",
    )
    hp, attack, defense, special_attack, special_defense, speed = map(
        F.col, BATTLE_STATS
    )
    attack_defense_diff = attack + special_attack - defense - special_defense
    return stats.withColumns(
        {
            "defensive_average": rounded_ratio(
                hp + defense + special_defense, F.lit(3), 1
            ),
            "offensive_average": rounded_ratio(
                attack + special_attack + speed, F.lit(3), 1
            ),
            "stat_class": classify_by_band("total_base_stats", STAT_CLASSES, "Basic"),
            "battle_focus": classify_stat_bias(
                attack_defense_diff, "Offensive", "Defensive", "Balanced"
            ),
            "attack_preference": classify_stat_bias(
                attack - special_attack, "Physical", "Special", "Mixed"
            ),
        }
    )


@view(int_creatures)
def creature_stat_percentiles(creatures: DataFrame) -> DataFrame:
    """One row per creature that has stats, with its percentile ranks for HP and total base stats."""
    level_from_stats = classify_by_band(
        "total_base_stats", EVOLUTION_LEVELS, TOP_EVOLUTION_LEVEL
    )
    level = F.when(is_fabled(), TOP_EVOLUTION_LEVEL).otherwise(level_from_stats)
    rank_cols = {
        "hp_percentile": "base_stat_hp",
        "total_percentile": "total_base_stats",
    }
    stats = materialize(
        creatures.select(
            "creature_id", *rank_cols.values(), level.alias("evolution_level")
        )
    )
    ranked_stats = with_percent_ranks(
        stats.filter(F.isnotnull("total_base_stats")), rank_cols
    )
    return ranked_stats.select(
        "creature_id", *rank_cols.values(), *rank_cols, "evolution_level"
    )


@table(int_creatures, key=["ability_name"])
def dim_abilities(creatures: DataFrame) -> DataFrame:
    """One row per ability (case-insensitive), with a gapless ID and usage metrics."""
    ability_names = unnest(creatures, "abilities.ability_name", "name")
    use_counts = materialize(
        ability_names.groupBy(F.lower("name").alias("ability_name")).agg(
            F.count("*").alias("use_count")
        )
    )
    abilities = with_row_numbers(use_counts, {"ability_id": ["ability_name"]})
    return with_percent_ranks(abilities, {"usage_percentile": "use_count"}).select(
        "ability_name",
        surrogate_key("ability_name").alias("ability_key"),
        "ability_id",
        "use_count",
        "usage_percentile",
        classify_by_band("usage_percentile", RARITIES, "Very Common").alias("rarity"),
    )


@table(int_creatures, key=["creature_id", "ability_name"])
def bridge_creature_abilities(creatures: DataFrame) -> DataFrame:
    """One row per creature and ability, with a synergy score and ability class."""
    creature_cols = ["creature_id", "generation_number", is_fabled().alias("is_fabled")]
    creature_abilities = unnest(
        creatures, distinct_abilities(), "ability", *creature_cols
    ).select("*", "ability.*")
    is_hidden = F.col("is_hidden")
    generation = F.col("generation_number")
    synergy_rules = [
        (~is_hidden & F.col("is_fabled"), 4.5),
        (is_hidden & (generation >= 5), 4.0),
        (is_hidden, 3.5),
    ]
    class_rules = [
        (is_hidden & (generation >= 6), "Modern Hidden Ability"),
        (is_hidden, "Hidden Ability"),
    ]
    return creature_abilities.select(
        "creature_id",
        "ability_name",
        surrogate_key("creature_id", "ability_name").alias("creature_ability_key"),
        "is_hidden",
        "slot_number",
        "generation_number",
        first_match(synergy_rules, 3.0).alias("ability_synergy"),
        first_match(class_rules, "Standard Ability").alias("ability_class"),
    )


@table(stg_moves, key=["move_id"])
def dim_moves(moves: DataFrame) -> DataFrame:
    """One row per move, with defaults for null values and its effect and power categories."""
    filled_moves = moves.fillna(
        {
            "damage_class": "physical",
            "power": 0,
            "accuracy": 0,
            "priority": 0,
            "generation_id": 1,
        }
    )
    is_status = F.col("damage_class") == "status"
    fallback_rules = [
        (F.col("priority") > 0, "Priority"),
        (is_status, "Status Effect"),
        (F.col("power") > 0, "Direct Damage"),
    ]
    return filled_moves.select(
        "move_id",
        "move_type",
        "damage_class",
        "power",
        "accuracy",
        "priority",
        "generation_id",
        "effect_text",
        classify_by_keyword(
            "effect_text", EFFECT_KEYWORDS, first_match(fallback_rules, "Other")
        ).alias("effect_category"),
        F.when(is_status, "Status")
        .otherwise(classify_by_band("power", POWER_CLASSES, "Extreme"))
        .alias("power_category"),
    )


@table(stg_creatures, stg_moves, key=["creature_id", "move_name"])
def bridge_creature_moves(creatures: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per creature and move, with the learn method and a same-type attack bonus (STAB) flag."""
    type_cols = ["primary_type", "secondary_type"]
    distinct_moves = first_of_each("moves", lambda move: move["move_name"])
    creature_moves = unnest(
        creatures, distinct_moves, "move", "creature_id", "creature_name", *type_cols
    )
    key = surrogate_key(
        "creature_id", "move_name", "learn_method", or_zero("level_learned_at")
    )
    has_type_bonus = is_true(F.col("move_type").isin(*map(F.col, type_cols)))
    priority_rules = [
        (F.contains("move_name", "creature_name"), "Signature"),
        (has_type_bonus & (F.col("level_learned_at") <= 20), "Early STAB"),
        (has_type_bonus, "STAB"),
        (F.col("learn_method") == "machine", "TM/HM"),
        (F.col("learn_method") == "tutor", "Tutor"),
    ]
    return join_dimension(
        creature_moves.select("*", "move.*"),
        moves.select("move_id", "move_type"),
        "move_id",
    ).select(
        "creature_id",
        "move_name",
        key.alias("creature_move_key"),
        "learn_method",
        "level_learned_at",
        "move_type",
        has_type_bonus.alias("has_type_bonus"),
        first_match(priority_rules, "Standard").alias("move_priority"),
    )
