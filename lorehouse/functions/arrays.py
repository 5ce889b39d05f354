"""Per-row array expressions that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it only once as the initial value of an empty `aggregate`."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches `predicate`, or null."""
    return F.get(F.filter(items, predicate), 0)


def first_of_each(items: Column | str, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array, keeping the first element per non-null key. Sorting keeps this O(n log n)."""
    keyed_items = F.transform(
        items,
        lambda item, index: F.struct(
            key(item).alias("key"), index.alias("place"), item.alias("item")
        ),
    )
    deduplicated = evaluate_once(
        F.sort_array(F.filter(keyed_items, lambda entry: entry["key"].isNotNull())),
        lambda entries: F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i - 1)["key"]),
        ),
    )
    return deduplicated["item"]


def sorted_distinct(items: Column | str) -> Column:
    """Return the sorted, distinct, non-null elements. A null input yields an empty array."""
    return F.sort_array(F.array_distinct(F.array_compact(F.coalesce(items, F.array()))))
