"""Dimensions for card packs, cycles, types and subtypes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.keys import surrogate_key
from lorehouse.operators.reshape import unnest
from lorehouse.plans.cards import CORE_PACK, KEYWORD_SEPARATOR
from lorehouse.plans.model import table
from lorehouse.plans.staging import (
    get_lookup_table,
    deduplicate_packs,
    stg_cards,
    stg_lookups,
    stg_packs,
)

COUNT_COLUMNS = ("card_count", "corp_count", "runner_count")


def _count_cards_by(cards: DataFrame, group_key: str) -> DataFrame:
    """Compute `COUNT_COLUMNS` for each group: the total card count and the count per side."""
    return cards.groupBy(group_key).agg(
        F.count("*").alias("card_count"),
        F.count_if(F.col("side_code") == "corp").alias("corp_count"),
        F.count_if(F.col("side_code") == "runner").alias("runner_count"),
    )


def _counts_or_zero() -> list[Column]:
    return [or_zero(name).alias(name) for name in COUNT_COLUMNS]


@table(stg_packs, stg_cards, key=["pack_code"])
def dim_card_packs(packs: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per pack code, with its declared size and actual card counts."""
    packs_with_counts = deduplicate_packs(packs).join(
        _count_cards_by(cards, "pack_code"), "pack_code", "left"
    )
    return packs_with_counts.select(
        "pack_code",
        surrogate_key("pack_code").alias("pack_key"),
        "pack_name",
        "cycle_code",
        "cycle_position",
        "release_date",
        "pack_size",
        *_counts_or_zero(),
        (F.col("pack_code") == CORE_PACK).alias("is_core"),
    )


@table(dim_card_packs, key=["cycle_code"])
def dim_card_cycles(packs: DataFrame) -> DataFrame:
    """One row per pack cycle, with its pack and card counts and release date range."""
    return (
        packs.filter(F.isnotnull("cycle_code"))
        .groupBy("cycle_code")
        .agg(
            F.count("*").alias("pack_count"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("latest_release"),
        )
    )


@table(stg_lookups, stg_cards, key=["type_code"])
def dim_card_types(lookups: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per card type in the lookup table, with the side that can play it and its card counts."""
    types = get_lookup_table(lookups, "card_types").withColumnsRenamed(
        {"code": "type_code", "name": "type_name"}
    )
    types_with_counts = types.join(
        _count_cards_by(cards, "type_code"), "type_code", "left"
    )
    return types_with_counts.select(
        "type_code", "type_name", "side_code", *_counts_or_zero()
    )


@table(stg_cards, key=["subtype_name"])
def dim_card_subtypes(cards: DataFrame) -> DataFrame:
    """One row per distinct card keyword, with its card counts."""
    keywords = F.array_remove(
        F.array_distinct(F.split("keywords", KEYWORD_SEPARATOR)), ""
    )
    subtype_counts = _count_cards_by(
        unnest(cards, keywords, "subtype_name", "side_code"), "subtype_name"
    )
    return subtype_counts.select(
        "subtype_name",
        surrogate_key("subtype_name").alias("subtype_key"),
        *COUNT_COLUMNS,
    )
