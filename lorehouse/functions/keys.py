"""Deterministic hash keys that depend only on the input values and are stable across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import as_column

# Sentinel that replaces null in the hash input.
NULL_MARKER = "_surrogate_key_null_"

# Exclusive upper bound for IDs hashed from string codes.
CODE_ID_RANGE = 1_000_000_000


def surrogate_key(*values: Column | str, null_marker: str = NULL_MARKER) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and joined with `-`.

    The default `null_marker` distinguishes null from an empty string; pass "" to treat them as equal.
    """
    if not values:
        raise ValueError("a key needs at least one column")
    key_parts = [
        F.coalesce(as_column(value).cast("string"), F.lit(null_marker))
        for value in values
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def code_id(code: Column | str) -> Column:
    """Hash a string code to an integer below `CODE_ID_RANGE`. Collisions are possible."""
    return F.pmod(F.xxhash64(code), F.lit(CODE_ID_RANGE))
