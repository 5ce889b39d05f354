"""Assign records to shards with weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (shard id, key) hash is mapped to an exponentially distributed score with the shard's weight as
its rate, and the record goes to the lowest-scoring shard. Shards therefore receive keys in proportion
to their weights. Scores are independent across shards: adding a shard only moves records into it, and
removing one only moves the records it held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.values import named
from lorehouse.llm.steps import store
from lorehouse.operators.ordering import with_row_numbers

Weights = Mapping[int, float]


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column | str, weights: Weights) -> Column:
    """Return the shard id for a key. Equal keys, including nulls, map to the same shard."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )

    def score_shard(shard: int, weight: float) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12) + 0.5
        ) / 2**52
        return F.struct(
            (-F.ln(uniform) / weight).alias("wait"), F.lit(shard).alias("shard")
        )

    return F.array_min(
        F.array(*[score_shard(shard, weight) for shard, weight in weights.items()])
    )["shard"]


def assign_shards(df: DataFrame, key: str, weights: Weights) -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, so the order is pseudorandom but deterministic. Records with the
    same key, including null, get adjacent slots. The input is materialized once and large shards
    are numbered in slices, so pass only the required columns.
    """
    sharded = df.select(
        F.struct(*map(named, df.columns)).alias("record"),
        shard_for_key(key, weights).alias("shard"),
        F.xxhash64(key).alias("order"),
        F.monotonically_increasing_id().alias("row"),
    )
    numbered = with_row_numbers(
        store(sharded), {"slot": ["order", "row"]}, by=["shard"]
    )
    input_cols = [
        F.col("record")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered.select(*input_cols, "shard", (F.col("slot") - 1).alias("slot"))


def find_moved_records(
    df: DataFrame, key: str, old_weights: Weights, new_weights: Weights
) -> DataFrame:
    """Return the records reassigned by a change of shards or weights, with `from_shard` and `to_shard`."""
    assignments = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_weights),
            "to_shard": shard_for_key(key, new_weights),
        }
    )
    return assignments.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(df: DataFrame, key: str, weights: Weights, output_dir: str) -> None:
    """Write the records to a new directory as Parquet, partitioned by shard, without a shuffle."""
    df.withColumn("shard", shard_for_key(key, weights)).write.parquet(
        output_dir, partitionBy="shard"
    )
