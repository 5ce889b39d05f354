"""Row numbers, running totals, lag/lead, ordered string aggregation and percent ranks for groups of any size.

Groups that fit in one task use a regular window or aggregate. Larger groups, including a large
ungrouped table, are range-partitioned into slices (see `slices`) that are processed separately. The
state carried between slices is one row per slice and is broadcast.

Sort orders are ascending with nulls first; see `nulls_last`. Rows with equal sort keys share a slice,
so end each sort order with a unique tiebreaker column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.values import as_column
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.slices import Order, sort_key, split_large_groups
from lorehouse.session import get_shuffle_partitions
from lorehouse.sources.scratch import materialize

LIST_SEPARATOR = ", "


def nulls_last(value: Column | str) -> list[Column]:
    """Return sort keys that order a column with nulls last."""
    return [F.isnull(value), as_column(value)]


def top(df: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the first `limit` rows by any Spark sort order, prepending a 1-based `place` column."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def _join_slice_carry(
    large_df: DataFrame, carry_df: DataFrame, slice_keys: Sequence[str]
) -> DataFrame:
    """Repartition by slice and broadcast-join the state carried into each slice."""
    # Slice IDs are numbered across all groups, so the ID alone is enough to distribute them.
    repartitioned = large_df.repartition(
        get_shuffle_partitions(large_df.sparkSession), slice_keys[-1]
    )
    return repartitioned.join(F.broadcast(carry_df), list(slice_keys), "left")


def _sum_preceding(weight: Column | str, window: WindowSpec) -> Column:
    return or_zero(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_prefix_sums(
    df: DataFrame,
    weight: Column,
    orders: Mapping[str, Order],
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add a column for each named sort order with the sum of `weight` over the preceding rows in the group.

    If `total` is set, also add a column of that name with the group total.
    """
    small_df, large_df = split_large_groups(
        df, by, {f"_{name}_slice": order for name, order in orders.items()}
    )
    window = Window.partitionBy(*by)
    result = small_df.withColumns(
        {
            name: _sum_preceding(weight, window.orderBy(*order))
            for name, order in orders.items()
        }
    )
    if total:
        result = result.withColumn(total, F.sum(weight).over(window))
    if large_df is None:
        return result

    large_result = large_df
    group_window = Window.partitionBy("_group")
    for name, order in orders.items():
        slice_keys = ["_group", f"_{name}_slice"]
        offsets = large_df.groupBy(*slice_keys).agg(
            _sum_preceding(F.sum(weight), group_window.orderBy(*slice_keys)).alias(
                "_offset"
            ),
            F.sum(F.sum(weight)).over(group_window).alias("_total"),
        )
        local_sum = _sum_preceding(
            weight, Window.partitionBy(*slice_keys).orderBy(*order)
        )
        large_result = _join_slice_carry(
            large_result.drop("_offset", "_total"), offsets, slice_keys
        )
        large_result = large_result.withColumn(name, F.col("_offset") + local_sum)
    if total:
        large_result = large_result.withColumn(total, F.col("_total"))
    return result.unionByName(large_result.select(*result.columns))


def with_row_numbers(
    df: DataFrame,
    orders: Mapping[str, Order],
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number within the group for each named sort order.

    If `size` is set, also add a column of that name with the group's row count.
    """
    indexed = with_prefix_sums(df, F.lit(1), orders, by, total=size)
    return indexed.withColumns({name: F.col(name) + 1 for name in orders})


def with_adjacent_value(
    df: DataFrame,
    name: str,
    value: Column | str,
    order: Order,
    by: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add the lag of `value` within the group (lead if `following`), or null if there is no adjacent row."""
    shift_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    small_df, large_df = split_large_groups(df, by, {"_slice": order})
    result = small_df.withColumn(
        name, shift_fn(value).over(Window.partitionBy(*by).orderBy(*order))
    )
    if large_df is None:
        return result

    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(as_column(value).alias("value"))
    slice_keys = ["_group", "_slice"]
    cross_slice = shift_fn(boundary_agg(wrapped, sort_key(order))).over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    in_slice = shift_fn(wrapped).over(Window.partitionBy(*slice_keys).orderBy(*order))
    joined = _join_slice_carry(
        large_df,
        large_df.groupBy(*slice_keys).agg(cross_slice.alias("_across")),
        slice_keys,
    )
    return result.unionByName(
        joined.select(*df.columns, F.coalesce(in_slice, "_across")["value"].alias(name))
    )


def _concat_ordered(text_col: str, order: Order) -> Column:
    """Build an aggregate that concatenates non-null strings in order, or yields null if there are none."""
    entries = F.collect_list(
        F.when(F.isnotnull(text_col), F.struct(*order, F.col(text_col).alias("_text")))
    )
    return F.when(
        F.size(entries) > 0,
        F.array_join(F.sort_array(entries)["_text"], LIST_SEPARATOR),
    )


def ordered_string_agg(
    df: DataFrame, by: str, text_col: str, name: str, size: str, order: Order = ()
) -> DataFrame:
    """Return one row per group, with its row count as `size` and its concatenated non-null strings as `name`.

    Strings are sorted by `order`, then by value. Large groups are sorted and concatenated per slice,
    so the final task only has to concatenate the partial results.
    """
    small_df, large_df = split_large_groups(df, [by], {"_slice": [*order, text_col]})
    aggregations = [
        F.count("*").alias(size),
        _concat_ordered(text_col, order).alias(name),
    ]
    result = small_df.groupBy(by).agg(*aggregations)
    if large_df is None:
        return result
    partials = large_df.groupBy(by, "_slice").agg(*aggregations)
    return result.unionByName(
        partials.groupBy(by).agg(
            F.sum(size).alias(size), _concat_ordered(name, ["_slice"]).alias(name)
        )
    )


def with_percent_ranks(df: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add a percent rank (the fraction of other rows with a smaller value) for each {output name: input column}.

    Only the histogram of distinct values is sorted, so even a heavily skewed value costs one
    row. Nulls are not ranked. The ranked columns must have a common type.
    """
    values = df.unpivot(
        [],
        [F.col(column).alias(name) for name, column in rank_cols.items()],
        "_name",
        "_value",
    )
    histogram = materialize(values.groupBy("_name", "_value").count()).filter(
        F.col("_value").isNotNull()
    )
    cumulative = with_prefix_sums(
        histogram, F.col("count"), {"_smaller": ["_value"]}, by=["_name"], total="_all"
    )
    percent_rank = F.coalesce(F.try_divide("_smaller", F.col("_all") - 1), F.lit(0.0))
    for name, column in rank_cols.items():
        ranks = cumulative.filter(F.col("_name") == name).select(
            F.col("_value").alias(column), percent_rank.alias(name)
        )
        df = join_dimension(df, ranks, column)
    return df
