"""Null-safe arithmetic, exact rounding and equal-width buckets."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import as_column

# Wide enough for the sum of 10^12 eighteen-digit integers, with headroom to scale it for rounding.
WIDE_INTEGER = "decimal(30,0)"


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_add(*values: Column | str) -> Column:
    """Add the values, treating null as 0."""
    return reduce(operator.add, map(or_zero, values))


def safe_subtract(*values: Column | str) -> Column:
    """Subtract the remaining values from the first, treating null as 0."""
    return reduce(operator.sub, map(or_zero, values))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given bounds, preserving nulls."""
    return F.when(
        value.isNotNull(),
        F.greatest(F.lit(lower_bound), F.least(F.lit(upper_bound), value)),
    )


def wide_sum(value: Column | str) -> Column:
    """Aggregate function: sum integers exactly, using a decimal to avoid bigint overflow."""
    return F.sum(as_column(value).cast("decimal(22,0)"))


def exact_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Return the ratio of two non-negative integers as a decimal, rounded half up.

    Dividing and then rounding would cause double rounding, so this uses integer arithmetic
    until the last step. Returns null if the denominator is zero or null.
    """
    scale = F.lit(10**places)
    divisor = as_column(denominator).cast("decimal(20,0)")
    dividend = as_column(numerator).cast(WIDE_INTEGER) * F.lit(2 * 10**places) + divisor
    scaled_ratio = F.try_divide(
        dividend - F.try_mod(dividend, divisor * 2), divisor * 2
    )
    return scaled_ratio / scale


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Return `exact_ratio` as a double."""
    return exact_ratio(numerator, denominator, places).cast("double")


def percentage(count: Column | str, total: Column | str, places: int) -> Column:
    """Return `count` as a percentage of `total`, rounded half up."""
    return rounded_ratio(as_column(count) * 100, total, places)


def rounded_mean(value: Column | str, places: int, per_unit: int = 1) -> Column:
    """Aggregate function: return the rounded mean, in units, of integers that count 1/`per_unit` increments."""
    return rounded_ratio(wide_sum(value), F.count(value) * per_unit, places)


def width_bucket(
    value: Column | str, lower_bound: float, upper_bound: float, num_buckets: int
) -> Column:
    """Return the 1-based bucket within [lower_bound, upper_bound); 0 for underflow, `num_buckets` + 1 for overflow."""
    if num_buckets < 1 or upper_bound <= lower_bound:
        raise ValueError("a histogram needs at least one bucket and a rising range")
    return F.width_bucket(
        value, F.lit(lower_bound), F.lit(upper_bound), num_buckets
    ).cast("int")
