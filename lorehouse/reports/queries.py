"""Standalone report queries, computed directly from the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorehouse.plans.craft import starship_measures
from lorehouse.plans.model import compute_from_raw
from lorehouse.plans.wide import entity_profiles, entity_sizes
from lorehouse.reports import definitions, pages
from lorehouse.reports.extracts import refresh_extracts
from lorehouse.reports.landing_report import load_and_report
from lorehouse.sources.scratch import new_scratch_path
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import get_table_path


def _refresh_extracts(spark: SparkSession, data_dir: str, *names: str) -> TableStore:
    return refresh_extracts(
        spark,
        data_dir,
        new_scratch_path(spark, "warehouse"),
        new_scratch_path(spark, "extracts"),
        names,
    )


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all extracts, then compute the overview page from them."""
    return pages.overview(_refresh_extracts(spark, data_dir))


def load_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed people and planets, build and validate the character dimension, and report on heights."""
    return load_and_report(
        spark,
        get_table_path(data_dir, "api_responses"),
        new_scratch_path(spark, "warehouse"),
    )


def report_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline counts for the dashboards."""
    return compute_from_raw(definitions.headline_counts, spark, data_dir)


def report_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name length statistics per universe."""
    return compute_from_raw(definitions.name_lengths, spark, data_dir)


def report_characters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a breakdown of each film's characters by importance."""
    return compute_from_raw(definitions.characters_per_film, spark, data_dir)


def report_notable_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 starships by number of film appearances."""
    return definitions.notable_ships(
        compute_from_raw(starship_measures, spark, data_dir)
    )


def report_starship_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate starships by class and by manufacturer."""
    return definitions.starship_groups(
        compute_from_raw(starship_measures, spark, data_dir)
    )


def report_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heights and weights by universe and size class."""
    return definitions.size_comparison(compute_from_raw(entity_sizes, spark, data_dir))


def report_largest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tallest and heaviest entities."""
    return definitions.largest_entities(
        compute_from_raw(entity_profiles, spark, data_dir)
    )


def report_universe_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and data completeness of each universe."""
    return definitions.universe_distribution(
        compute_from_raw(entity_profiles, spark, data_dir)
    )


def report_creature_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean battle stats per primary type."""
    return compute_from_raw(definitions.creature_type_stats, spark, data_dir)


def report_top_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 creatures by total stats."""
    return compute_from_raw(definitions.top_creatures, spark, data_dir)


def report_populated_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 locations by population."""
    return compute_from_raw(definitions.populated_locations, spark, data_dir)


def report_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mean power and special abilities per universe."""
    return compute_from_raw(definitions.power_ratings, spark, data_dir)


def report_location_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations by universe and type."""
    return compute_from_raw(definitions.location_types, spark, data_dir)


def report_film_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film with its era and a breakdown of its characters by narrative role."""
    return compute_from_raw(definitions.film_timeline, spark, data_dir)


def report_universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize characters and locations per universe."""
    return compute_from_raw(definitions.universe_summary, spark, data_dir)


def report_location_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all locations, with physical measurements for planets."""
    return compute_from_raw(definitions.location_details, spark, data_dir)


def page_height_against_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the wide saga extract and return the height vs. mass scatter plot points."""
    return pages.height_against_mass(_refresh_extracts(spark, data_dir, "obt_saga"))


def page_type_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the wide creature extract and return average stats per primary type."""
    return pages.average_stats_by_type(
        _refresh_extracts(spark, data_dir, "obt_creatures")
    )


def page_character_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the character list and return the first 50 index entries."""
    return pages.get_character_index_page(
        _refresh_extracts(spark, data_dir, "character_list")
    )
