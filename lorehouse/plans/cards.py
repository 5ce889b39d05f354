"""Dimension and fact tables for the card game's cards and factions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import (
    exact_ratio,
    or_zero,
    rounded_ratio,
    safe_divide,
)
from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import classify_by_band, first_match
from lorehouse.functions.text import count_parts
from lorehouse.operators.joins import join_dimension
from lorehouse.plans.model import table
from lorehouse.plans.staging import (
    get_lookup_table,
    deduplicate_packs,
    stg_cards,
    stg_lookups,
    stg_packs,
)

CORE_PACK = "core"
KEYWORD_SEPARATOR = " - "

# Matches "gain" or "take" before "credit". The atomic group tries only the first occurrence, for linear-time matching.
EARNS_CREDITS_PATTERN = r"(?s)\A(?>.*?(?:gain|take)).*?credit"

# Faction tiers by card count and by the fraction of cards that earn credits.
FACTION_TIERS = [(">", 120, "Major"), (">", 70, "Standard"), (">", 20, "Minor")]
ECONOMY_TIERS = [
    (">=", 0.2, "Strong Economy"),
    (">=", 0.15, "Good Economy"),
    (">=", 0.1, "Moderate Economy"),
    (">=", 0, "Weak Economy"),
]

# Minimum (advancement cost, strength, cost) per tier. Meeting any applicable threshold qualifies.
POWER_TIERS = {"High": (5, 4, 4), "Medium": (3, 2, 2)}


def is_type(*type_codes: str) -> Column:
    """Return whether a card's type is in `type_codes`."""
    return F.col("type_code").isin(*type_codes)


def with_pack(cards: DataFrame, packs: DataFrame) -> DataFrame:
    """Add the `release_date` and `cycle_code` of each card's pack."""
    return join_dimension(
        cards,
        deduplicate_packs(packs).select("pack_code", "release_date", "cycle_code"),
        "pack_code",
    )


def popularity_score() -> Column:
    """Estimate a card's popularity from its pack: the core set scores highest, followed by older packs."""
    age_score = classify_by_band(
        F.year("release_date"),
        [("<=", 2014, 65), ("<=", 2016, 50), (">", 2016, 40)],
        20,
    )
    return first_match(
        [(F.isnull("faction_code"), 30), (F.col("pack_code") == CORE_PACK, 70)],
        age_score,
    )


@table(stg_cards, stg_lookups, key=["card_id"])
def dim_cards(cards: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per card, with its faction and type names."""
    for endpoint, prefix in (("factions", "faction"), ("card_types", "type")):
        lookup_df = (
            get_lookup_table(lookups, endpoint)
            .select("code", "name")
            .toDF(f"{prefix}_code", f"{prefix}_name")
        )
        cards = join_dimension(cards, lookup_df, f"{prefix}_code")
    return cards.select(
        "card_id",
        "card_code",
        "card_name",
        "type_code",
        "type_name",
        "faction_code",
        "faction_name",
        "side_code",
        "pack_code",
        "cost",
        F.col("faction_cost").alias("influence_cost"),
        F.col("uniqueness").alias("is_unique_card"),
    )


@table(stg_lookups, stg_cards, stg_packs, key=["faction_code"])
def dim_factions(lookups: DataFrame, cards: DataFrame, packs: DataFrame) -> DataFrame:
    """One row per faction, with card counts by category, release date range and economy strength.

    Cards are pre-aggregated by faction and pack, so no join processes card-level rows.
    """
    text = F.lower("card_text")
    count_conditions = {
        "num_cards": F.lit(True),
        "num_identities": is_type("identity"),
        "num_ice": is_type("ice"),
        "num_agendas": is_type("agenda"),
        "num_events_operations": is_type("event", "operation"),
        "num_icebreakers": is_type("program") & text.contains("icebreaker"),
        "num_economy_cards": text.rlike(EARNS_CREDITS_PATTERN)
        | text.contains("credit for each"),
    }
    pack_counts = cards.groupBy("faction_code", "pack_code").agg(
        *[F.count_if(cond).alias(name) for name, cond in count_conditions.items()]
    )
    faction_stats = (
        with_pack(pack_counts, packs)
        .groupBy("faction_code")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("latest_release"),
        )
    )
    factions = get_lookup_table(lookups, "factions").select(
        F.col("code").alias("faction_code")
    )
    return factions.join(faction_stats, "faction_code", "left").select(
        "faction_code",
        surrogate_key("faction_code").alias("faction_key"),
        *[or_zero(name).alias(name) for name in count_conditions],
        "first_release",
        "latest_release",
        classify_by_band("num_cards", FACTION_TIERS, "Mini").alias("faction_tier"),
        classify_by_band(
            safe_divide("num_economy_cards", "num_cards"), ECONOMY_TIERS, "Unknown"
        ).alias("economy_strength"),
    )


@table(stg_cards, stg_packs, key=["card_id"])
def fact_cards(cards: DataFrame, packs: DataFrame) -> DataFrame:
    """One row per card, with its cost efficiency, popularity score and a value index combining both."""
    is_agenda = is_type("agenda")
    has_strength = is_type("ice", "program", "hardware")
    benefit = first_match(
        [(has_strength, F.col("strength")), (is_agenda, F.col("agenda_points"))]
    )
    efficiency = exact_ratio(
        benefit,
        F.when(is_agenda, F.col("advancement_cost")).otherwise(F.col("cost")),
        2,
    )
    value_in_tenths = (
        6 * popularity_score()
        + 200 * or_zero(efficiency)
        + F.when(is_type("identity"), 300).otherwise(0)
    )
    return with_pack(cards, packs).select(
        "card_id",
        surrogate_key("card_code").alias("card_key"),
        "release_date",
        efficiency.cast("double").alias("cost_efficiency"),
        rounded_ratio(F.coalesce("agenda_points", "strength"), "faction_cost", 2).alias(
            "influence_efficiency"
        ),
        F.length("card_text").cast("bigint").alias("text_length"),
        count_parts("keywords", KEYWORD_SEPARATOR).alias("keyword_count"),
        popularity_score().alias("popularity_score"),
        F.round(value_in_tenths / 10).try_cast("bigint").alias("card_value_index"),
    )


@table(stg_cards, key=["card_id"])
def fact_card_power(cards: DataFrame) -> DataFrame:
    """One row per card, with a power score and tier based on the relevant measure for its type."""
    advancement, strength, cost = map(or_zero, ("advancement_cost", "strength", "cost"))
    is_agenda = is_type("agenda")
    has_strength = is_type("ice", "program")

    def meets_threshold(
        min_advancement: int, min_strength: int, min_cost: int
    ) -> Column:
        meets_type_threshold = (is_agenda & (advancement >= min_advancement)) | (
            has_strength & (strength >= min_strength)
        )
        return meets_type_threshold | (cost >= min_cost)

    return cards.select(
        "card_id",
        surrogate_key("card_code").alias("card_key"),
        "type_code",
        first_match(
            [(is_agenda, 2 * advancement), (has_strength, 3 * strength)], 2 * cost
        ).alias("card_power_score"),
        first_match(
            [
                (meets_threshold(*thresholds), tier)
                for tier, thresholds in POWER_TIERS.items()
            ],
            "Low",
        ).alias("power_tier"),
    )
