"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.bitmaps import bit_mask, word_index
from lorehouse.session import (
    get_rows_per_task,
    run_concurrently,
    get_shuffle_partitions,
)
from lorehouse.sources.scratch import materialize

# Salt blocks are hash-partitioned, so a few per task balance the load. More would replicate rows needlessly.
BLOCKS_PER_TASK = 4

_BLOCKS = ("_left_block", "_right_block")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension that has one row per join key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits skewed partitions. Skew handling requires a shuffle on both sides, but a dimension that
    was just grouped by `join_keys` would skip its shuffle. To force one, the join uses a copy of
    each key, built with an expression that the optimizer does not simplify.
    """
    key_aliases = {f"_{name}_copy": name for name in join_keys}
    keyed_dimension = dimension.withColumns(
        {alias: F.greatest(name, name) for alias, name in key_aliases.items()}
    )
    conditions = [F.col(name) == F.col(alias) for alias, name in key_aliases.items()]
    return facts.join(keyed_dimension.drop(*join_keys), conditions, how).drop(
        *key_aliases
    )


def materialize_and_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Materialize both sides before `salted_join` to avoid recomputing expensive inputs."""
    return salted_join(
        *run_concurrently(left.sparkSession, materialize, [left, right]), key
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys. Each side is read twice.

    Small inputs can produce a huge output. AQE sees only the input sizes and would coalesce the join
    into a few tasks, so the partition count is fixed. Any key that produces too many rows for one
    task is salted on both sides: its rows are hashed into blocks, and each pair of blocks is
    joined separately.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    skewed_keys = _find_skewed_keys(
        left, right, key, most_blocks=BLOCKS_PER_TASK * num_partitions
    )
    if skewed_keys.isEmpty():
        return left.repartition(num_partitions, key).join(
            right.repartition(num_partitions, key), key
        )
    # Materializing gives the keys a known size, so the planner broadcasts them only if they are small enough.
    skewed_keys = materialize(skewed_keys)

    def add_salt(df: DataFrame, side: str, other: str) -> DataFrame:
        own_block = F.pmod(
            F.xxhash64(*df.columns), F.coalesce(f"_{side}_blocks", F.lit(1))
        )
        other_blocks = F.sequence(
            F.lit(0), F.coalesce(f"_{other}_blocks", F.lit(1)) - 1
        )
        return (
            df.join(skewed_keys, key, "left")
            .select(
                *df.columns,
                own_block.alias(f"_{side}_block"),
                F.explode(other_blocks).alias(f"_{other}_block"),
            )
            .repartition(num_partitions, key, *_BLOCKS)
        )

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), [key, *_BLOCKS])
        .drop(*_BLOCKS)
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, key: str, most_blocks: int
) -> DataFrame:
    """Return the keys whose join output is too large for one task, with the number of salt blocks per side."""
    max_pairs = get_rows_per_task(left.sparkSession)
    keys = left.select(key, F.lit("left").alias("_side")).union(
        right.select(key, F.lit("right"))
    )
    row_counts = {
        side: F.count_if(F.col("_side") == side).cast("double")
        for side in ("left", "right")
    }
    block_counts = [
        F.least(F.ceil(row_count / math.sqrt(max_pairs)), F.lit(most_blocks)).alias(
            f"_{side}_blocks"
        )
        for side, row_count in row_counts.items()
    ]
    key_stats = keys.groupBy(key).agg(
        (row_counts["left"] * row_counts["right"]).alias("_pairs"), *block_counts
    )
    return key_stats.filter(F.col("_pairs") > max_pairs).drop("_pairs")


def count_distinct_members(
    groups: DataFrame, members: DataFrame, key: str, member_col: str, name: str
) -> DataFrame:
    """Compute the exact number of distinct members linked to each group by the join `key`.

    `groups` contains the grouping columns and `key`; `members` contains `key` and the numeric
    `member_col`. To avoid generating (group, member) pairs, members are packed into 64-bit bitmap words,
    which are ORed per group before counting set bits. A group's words are distributed across all tasks.
    """
    group_cols = [column for column in groups.columns if column != key]
    bitmaps = members.groupBy(key, word_index(member_col).alias("_word")).agg(
        F.bit_or(bit_mask(member_col)).alias("_bits")
    )
    merged = (
        materialize_and_join(groups, bitmaps, key)
        .groupBy(*group_cols, "_word")
        .agg(F.bit_or("_bits").alias("_bits"))
    )
    return merged.groupBy(*group_cols).agg(F.sum(F.bit_count("_bits")).alias(name))
