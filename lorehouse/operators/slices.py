"""Cutting the groups that are too large for one task into slices of their sort order.

A window or an ordered aggregate puts each group into one task. `split_large_groups` finds, from a
sample, the groups for which that is too much, and gives their rows a slice number that rises with
the sort order. The caller then works per slice and combines one summary row per slice.

The samples only balance the work: whichever groups and cuts they pick, results are exact. The cuts
are fixed before any row is marked, so a task that is run again marks its rows as it did before.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lorehouse.functions.values import as_column, is_true
from lorehouse.session import get_rows_per_task

# Slices grow once there would be more than this many, which bounds the sample, the cuts and the summaries.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20

Order = Sequence[Column | str]


def sort_key(values: Order) -> Column:
    """The values as one struct. Structs compare field by field, nulls first, and null equals null."""
    return F.struct(
        *[
            as_column(value).alias(f"c{at}")
            for at, value in enumerate(values or [F.lit(0)])
        ]
    )


def split_large_groups(
    rows: DataFrame, by: Sequence[str], orders: Mapping[str, Order]
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of the groups that fit into a task, and those of the others, if there are any.

    The second frame has the group as the struct `_group` and, under each name in `orders`, the
    row's slice in that order. `rows` is scanned several times, so store it first if it is costly.
    """
    slice_rows = _estimate_rows_per_slice(rows, by)
    if slice_rows is None:
        return rows, None

    group_hash = F.xxhash64(sort_key(by))
    keys = {name: sort_key([group_hash, *order]) for name, order in orders.items()}
    step = min(SAMPLES_PER_SLICE, slice_rows)

    def cuts_of(key: Column) -> Column:
        chosen = F.filter(
            F.sort_array(F.collect_list(key)), lambda _, at: at % step == step - 1
        )
        return F.transform(chosen, lambda cut: F.to_json(cut))

    # One cut per slice comes back, so about `MAX_SLICES` keys at most.
    large_groups = sorted(
        rows.sample(step / slice_rows, seed=0)
        .groupBy(group_hash.alias("group_hash"))
        .agg(
            F.count("*").alias("sampled"),
            *[cuts_of(key).alias(name) for name, key in keys.items()],
        )
        .filter(F.col("sampled") >= step)
        .collect()
    )
    is_large = group_hash.isin([group.group_hash for group in large_groups])
    large = rows.filter(is_large).withColumn("_group", sort_key(by))
    for name, key in keys.items():
        large = _with_slice_index(
            large, name, key, [cut for group in large_groups for cut in group[name]]
        )
    return rows.filter(~is_large), large


def _estimate_rows_per_slice(rows: DataFrame, by: Sequence[str]) -> int | None:
    """How many rows a slice should hold, or None if no group seems to have more than that."""
    least = get_rows_per_task(rows.sparkSession)
    share = min(1.0, SAMPLES_PER_SLICE / least)
    sizes = (
        rows.sample(share, seed=0)
        .groupBy(*by)
        .agg((F.count("*") / share).alias("size"))
    )
    total, largest = sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    slice_rows = max(least, math.ceil(total / MAX_SLICES))
    return slice_rows if largest > slice_rows else None


def _with_slice_index(
    rows: DataFrame, name: str, key: Column, cuts: Sequence[str]
) -> DataFrame:
    """Add the number of `cuts`, sorted keys as JSON, that are at most the row's key.

    This is a binary search with one projection per step, a form that stays in generated code.
    """
    rows = rows.withColumns({"_key": key, name: F.lit(0)})
    key_list = ArrayType(rows.schema["_key"].dataType)
    for depth in reversed(range(len(cuts).bit_length())):
        stride = 2**depth
        pivots = F.from_json(
            F.lit(f"[{','.join(cuts[stride - 1 :: 2 * stride])}]"), key_list
        )
        past_pivot = is_true(F.get(pivots, F.col(name)) <= F.col("_key"))
        rows = rows.withColumn(name, 2 * F.col(name) + past_pivot.cast("int"))
    return rows.drop("_key")
