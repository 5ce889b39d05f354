"""Profiling and estimation jobs over the raw tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorehouse.plans.model import Frames, compute_from_raw
from lorehouse.plans.saga_links import int_film_characters
from lorehouse.plans.staging import stg_films, stg_species
from lorehouse.plans.wide import entity_sizes
from lorehouse.profiling import readings, sketches, weights
from lorehouse.reports.definitions import unpivot_sizes
from lorehouse.sources.store import create_scratch_store
from lorehouse.sources.tables import (
    KEYED_RAW_TABLES,
    read_table,
    repartition_small_input,
    get_string_columns,
)

CLASS_PERCENTILES = (20, 40, 60, 80, 95)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of `raw_people`."""
    return sketches.profile_columns(
        read_table(spark, data_dir, "raw_people"), get_string_columns("raw_people")
    )


def suggest_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a staging type for each raw column, and whether to add a not-null check."""
    return readings.suggest_column_types(
        {
            name: repartition_small_input(read_table(spark, data_dir, name))
            for name in KEYED_RAW_TABLES
        }
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate height and weight percentile cutoffs for each universe."""
    sizes = unpivot_sizes(compute_from_raw(entity_sizes, spark, data_dir))
    return sketches.approx_percentiles(
        sizes, ["universe", "measure"], "value", CLASS_PERCENTILES
    )


def approx_species_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people who appear in each species' films."""
    tables = Frames(spark, data_dir)
    return sketches.estimate_species_reach(
        tables[stg_species], tables[stg_films], tables[int_film_characters]
    )


def fit_weight_from_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a weight model for each universe, then use it to predict entity weights."""
    split_df = weights.with_train_test_split(
        compute_from_raw(entity_sizes, spark, data_dir)
    )
    return weights.predict(
        split_df,
        create_scratch_store(spark, "models").save(
            "weight_models", weights.fit(split_df)
        ),
    )
