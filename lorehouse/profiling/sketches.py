"""Approximate aggregations using mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.values import named, whole_number
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import unnest

# HyperLogLog with 2^14 buckets has a standard error of 0.8% and takes 16 KB at most.
HLL_BITS = 14

# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact null, empty and whole-number counts and an approximate distinct count per string column."""

    def profile_column(name: str) -> Column:
        text = named(name)
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), HLL_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(text.isNull()).alias("null_count"),
            F.count_if(text == "").alias("empty_count"),
            F.count(whole_number(text)).alias("whole_number_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def approx_percentiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of `column`, with one row per group and `percent`."""
    cutoffs = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    aggregated = df.groupBy(*by).agg(
        F.count(column).alias("value_count"), cutoffs.alias("cut_value")
    )
    with_percentiles = aggregated.withColumn("percent", F.lit(list(percentiles)))
    exploded = with_percentiles.select(
        *by, "value_count", F.inline(F.arrays_zip("percent", "cut_value"))
    )
    return exploded.select(*by, "percent", "value_count", "cut_value")


def estimate_species_reach(
    species: DataFrame, films: DataFrame, cast: DataFrame
) -> DataFrame:
    """Estimate the number of distinct people in each species' films by merging per-film HLL sketches."""
    cast_sketches = cast.groupBy("film_id").agg(
        F.hll_sketch_agg("people_id", HLL_BITS).alias("cast")
    )
    reach = (
        join_dimension(
            unnest(films, "species_ids", "species_id", "film_id"),
            cast_sketches,
            "film_id",
        )
        .groupBy("species_id")
        .agg(
            F.count("*").alias("film_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cast")).alias("costar_estimate"),
        )
    )
    counts = [or_zero(name).alias(name) for name in ("film_count", "costar_estimate")]
    return species.join(reach, "species_id", "left").select("species_id", *counts)
