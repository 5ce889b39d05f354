"""Dashboard page queries, which read only the stored extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import rounded_mean
from lorehouse.operators.ordering import top
from lorehouse.sources.store import TableStore


def overview(extracts: TableStore) -> DataFrame:
    """Return the six per-universe character and location counts, with grand totals on each row."""
    global_window = Window.partitionBy()

    def sum_entity_counts(entity_type: str) -> Column:
        return F.sum(
            F.when(F.col("entity_type") == entity_type, F.col("entity_count"))
        ).over(global_window)

    return extracts.read("universe_stats").withColumns(
        {
            "total_universes": F.size(
                F.collect_set("universe").over(global_window)
            ).cast("bigint"),
            "total_characters": sum_entity_counts("Characters"),
            "total_locations": sum_entity_counts("Locations"),
        }
    )


def height_against_mass(extracts: TableStore) -> DataFrame:
    """Return one scatter plot point per person with non-null height and mass, deduplicated across films."""
    points = extracts.read("obt_saga").select(
        "people_id", "character_name", "height_cm", "mass_kg", "planet_name"
    )
    return points.dropna(subset=["height_cm", "mass_kg"]).distinct()


def average_stats_by_type(extracts: TableStore) -> DataFrame:
    """Return rounded stats per primary type, deduplicating creatures that have multiple abilities."""
    creatures = extracts.read("obt_creatures").select(
        "creature_id", "primary_type", "base_stat_hp", "total_base_stats"
    )
    return (
        creatures.distinct()
        .groupBy("primary_type")
        .agg(
            F.count("*").alias("creature_count"),
            rounded_mean("base_stat_hp", places=0).alias("avg_hp"),
            rounded_mean("total_base_stats", places=0).alias("avg_total_stats"),
            F.min("total_base_stats").alias("min_total_stats"),
            F.max("total_base_stats").alias("max_total_stats"),
        )
    )


def get_character_index_page(extracts: TableStore, page_size: int = 50) -> DataFrame:
    """Return the first page of the character index, sorted by universe and name."""
    entries = (
        extracts.read("character_list")
        .select("universe", "character_name", "character_source_id")
        .distinct()
    )
    return top(
        entries,
        page_size,
        "universe",
        F.asc_nulls_last("character_name"),
        "character_source_id",
    )
