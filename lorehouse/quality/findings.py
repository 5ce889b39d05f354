"""Checks that look across rows. Each returns what is wrong as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from lorehouse.functions.rules import first_match
from lorehouse.functions.values import named, utc_clock, wall_clock
from lorehouse.operators.joins import lookup
from lorehouse.operators.ordering import nulls_last, with_neighbour
from lorehouse.operators.reshape import columns_except

GAP_POLICIES = ("allowed", "not_allowed", "required")


def repeated_values(rows: DataFrame, *columns: str) -> DataFrame:
    """The values that more than one row holds, with their `occurrences`.

    A single column's nulls are ignored; in a combination, null is a value like any other.
    """
    if len(columns) == 1:
        rows = rows.filter(F.isnotnull(columns[0]))
    return (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def orphans(
    children: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """The children whose non-null `column` matches no parent."""
    keys = parents.select(F.col(parent_column).alias(column)).distinct()
    return lookup(children.filter(F.isnotnull(column)), keys, column, how="left_anti")


def _per_side(a: DataFrame, b: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """`count_a` and `count_b` per group, from one shuffle of both sides' partial counts."""
    tagged = a.select(*by, F.lit(True).alias("_in_a")).unionByName(
        b.select(*by, F.lit(False).alias("_in_a"))
    )
    in_a = F.col("_in_a")
    groups = tagged.groupBy(*map(named, tagged.columns[:-1]))
    return groups.agg(
        F.count_if(in_a).alias("count_a"), F.count_if(~in_a).alias("count_b")
    )


def row_count_comparison(
    a: DataFrame, b: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Both sides' row counts per group, null where a side lacks the group, and three verdicts.

    `diff_count` tests for equal counts, `row_count_delta` that a has fewer rows than b, and
    `same_cardinality` that both have the group equally often.
    """
    counts = _per_side(a, b, by)
    if by:
        counts = counts.withColumns(
            {name: F.nullif(F.col(name), F.lit(0)) for name in ("count_a", "count_b")}
        )
    surplus = F.col("count_a") - F.col("count_b")
    return counts.withColumns(
        {
            "diff_count": F.abs(surplus),
            "row_count_delta": first_match(
                [(surplus > 0, surplus), (surplus == 0, 1)], 0
            ),
            "same_cardinality": surplus.eqNullSafe(0),
        }
    )


def table_differences(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str] = (),
    exclude: Sequence[str] = (),
    places: int | None = None,
) -> DataFrame:
    """The distinct rows that only one side has, led by `which_diff`.

    Compares the given `columns`, or all but those to `exclude`; fractions are rounded to `places`.
    """
    if columns and exclude:
        raise ValueError("give the columns to compare or those to exclude, not both")
    compared = list(columns) or columns_except(a, exclude)
    wanted = {name.lower() for name in compared}
    for side in (a, b):
        present = {name.lower() for name in columns_except(side, exclude)}
        if unmatched := (wanted - present if columns else wanted ^ present):
            raise ValueError(f"the sides do not share the columns {sorted(unmatched)}")

    def comparable(side: DataFrame) -> DataFrame:
        side = side.select(*[named(name).alias(name) for name in compared])
        if places is None:
            return side
        fractions = [
            column.name
            for column in side.schema
            if isinstance(column.dataType, FractionalType)
        ]
        return side.withColumns(
            {name: F.round(named(name), places) for name in fractions}
        )

    kept = [named(name) for name in compared]
    side = first_match(
        [(F.col("count_b") == 0, "a_minus_b"), (F.col("count_a") == 0, "b_minus_a")]
    )
    tagged = _per_side(comparable(a), comparable(b), kept).select(
        side.alias("which_diff"), *kept
    )
    return tagged.filter(F.isnotnull("which_diff"))


def _tie_breaker(rows: DataFrame, row_key: Sequence[str]) -> list[Column | str]:
    """What orders rows with equal values: their key or, failing that, a hash of the whole row."""
    return list(row_key) or [F.xxhash64(F.to_json(F.struct(*map(named, rows.columns))))]


def range_conflicts(
    rows: DataFrame,
    lower: str,
    upper: str,
    by: Sequence[str] = (),
    gaps: str = "allowed",
    allow_zero_length: bool = False,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """The ranges that are malformed or clash with the next of their group, and the `problem`."""
    if gaps not in GAP_POLICIES:
        raise ValueError(f"gaps must be one of {GAP_POLICIES}, not {gaps!r}")
    order = [*nulls_last(lower), *nulls_last(upper), *_tie_breaker(rows, row_key)]
    paired = with_neighbour(rows, "next_lower_bound", lower, order, by, following=True)
    start = F.col(lower)
    end = F.col(upper)
    following = F.col("next_lower_bound")
    problems = [(start.isNull() | end.isNull() | (start > end), "invalid")]
    if not allow_zero_length:
        problems.append((start == end, "zero_length"))
    problems.append((end > following, "overlap"))
    if gaps == "not_allowed":
        problems.append((end < following, "gap"))
    if gaps == "required":
        problems.append((end == following, "no_gap"))
    return paired.withColumn("problem", first_match(problems)).filter(
        F.isnotnull("problem")
    )


def sequence_breaks(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    step: int = 1,
    unit: str | None = None,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """The rows whose value is not `previous_value` plus one step; with `unit`, a step in time."""
    present = rows.filter(F.isnotnull(column))
    paired = with_neighbour(
        present, "previous_value", column, [column, *_tie_breaker(rows, row_key)], by
    )
    previous = F.col("previous_value")
    expected = (
        F.timestamp_add(unit, F.lit(step), previous)
        if unit
        else F.try_add(previous, F.lit(step))
    )
    return paired.filter(previous.isNotNull() & ~expected.eqNullSafe(F.col(column)))


def stale_groups(
    rows: DataFrame,
    column: str,
    as_of: datetime,
    age: int,
    unit: str,
    by: Sequence[str] = (),
    whole_days: bool = False,
) -> DataFrame:
    """The groups whose `most_recent` value lies before `threshold`, which is `age` units before `as_of`.

    A naive `as_of` is in UTC. Dates, and with `whole_days` also instants, compare by their day.
    """
    as_of = as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
    threshold = F.timestamp_add(unit, F.lit(-age), wall_clock(as_of))
    newest = F.max(column)
    kind = dict(rows.dtypes)[column]
    if whole_days or kind == "date":
        newest = (utc_clock(newest) if kind == "timestamp" else newest).cast("date")
        threshold = threshold.cast("date")
    elif kind == "timestamp":
        threshold = F.concat(threshold.cast("string"), F.lit("Z")).cast("timestamp")
    groups = (
        rows.groupBy(*by)
        .agg(newest.alias("most_recent"))
        .withColumn("threshold", threshold)
    )
    return groups.filter(F.col("most_recent") < F.col("threshold"))
