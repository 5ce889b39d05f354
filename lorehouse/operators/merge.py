"""Deduplicate, diff and upsert tables by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.rules import first_match
from lorehouse.functions.values import named
from lorehouse.operators.reshape import union_by_name

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def deduplicate(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order`, which accepts any Spark sort expressions.

    Spark plans this filter as a window group limit before and after the shuffle. Each input task emits
    one candidate per key, so the rows of a hot key are never all shuffled to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two table snapshots and label each key's `change` as inserted, deleted, updated or unchanged.

    Comparison is null-safe, including for keys. Only the keys and a hash of each row are shuffled.
    """
    row_hash = F.unhex(
        F.md5(
            F.to_json(
                F.struct(*map(named, after.columns)),
                {"timestampFormat": _TIMESTAMP_FORMAT},
            )
        )
    )
    hashes = union_by_name(
        [
            before.select(*keys, row_hash.alias("_was")),
            after.select(*keys, row_hash.alias("_is")),
        ]
    )
    old, new = F.max("_was"), F.max("_is")
    change = first_match(
        [
            (old.isNull(), "inserted"),
            (new.isNull(), "deleted"),
            (old != new, "updated"),
        ],
        "unchanged",
    )
    return hashes.groupBy(*keys).agg(change.alias("change"))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert `source` into `target`, both unique by `key`, and record each row's `action`.

    Source values overwrite target values, even when null, and new columns are added. Target-only columns
    and rows are preserved. `action` is inserted, kept (target only), updated or unchanged. The last two
    are determined by the `compared` columns, which default to all non-key source columns.
    """
    source_cols = [name for name in source.columns if name != key]
    target_cols = [name for name in target.columns if name != key]
    old = target.select(key, F.struct(*map(named, target.columns)).alias("_old"))
    new = source.select(key, F.struct(*map(named, source.columns)).alias("_new"))

    def get_old_value(name: str) -> Column:
        return F.col("_old")[name] if name in target_cols else F.lit(None)

    def get_merged_value(name: str) -> Column:
        if name not in source_cols:
            return get_old_value(name)
        return F.when(F.isnull("_new"), get_old_value(name)).otherwise(
            F.col("_new")[name]
        )

    changes = [
        (~get_old_value(name).eqNullSafe(get_merged_value(name)), "updated")
        for name in compared or source_cols
    ]
    action = first_match(
        [(F.isnull("_old"), "inserted"), (F.isnull("_new"), "kept"), *changes],
        "unchanged",
    )
    merged_cols = [
        get_merged_value(name).alias(name)
        for name in dict.fromkeys(target_cols + source_cols)
    ]
    # Unlike a full outer join, this avoids shuffling the target's rows when the source is small.
    joined = union_by_name(
        [old.join(new, key, "left"), new.join(old, key, "left_anti")]
    )
    return joined.select(key, *merged_cols, action.alias("action"))
