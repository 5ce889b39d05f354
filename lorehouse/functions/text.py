"""Text cleaning and formatting expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import as_column

# Strings that the sources use for missing values.
PLACEHOLDERS = ("", "none", "unknown")

# Ordered regex replacements that convert lowercase text to a slug.
_SLUG_STEPS = ((r"[ -]+", "_"), (r"[^a-z0-9_]+", ""), (r"\A(?=[0-9])", "_"))

# (power of ten, unit name) pairs in descending order.
_AMOUNT_UNITS = ((9, "billion"), (6, "million"), (3, "thousand"))


def null_if_placeholder(
    text: Column | str, placeholders: tuple[str, ...] = PLACEHOLDERS
) -> Column:
    """Replace text that exactly matches a placeholder with null."""
    text = as_column(text)
    return F.when(~text.isin(*placeholders), text)


def lower_or_unknown(text: Column | str) -> Column:
    """Lowercase the text, replacing null with `unknown`."""
    return F.coalesce(F.lower(text), F.lit("unknown"))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def count_parts(text: Column | str, separator: str) -> Column:
    """Count the parts of a delimited string, returning 0 for null or empty text."""
    part_count = F.size(F.split(text, re.escape(separator)))
    return F.when(F.length(text) > 0, part_count).otherwise(0).cast("bigint")


def slug(text: Column | str) -> Column:
    """Convert text to an identifier of a-z, 0-9 and underscores. Null yields an empty string."""
    result = F.lower(F.coalesce(text, F.lit("")))
    for pattern, replacement in _SLUG_STEPS:
        result = F.regexp_replace(result, pattern, replacement)
    return result


def slugify_name(name: str) -> str:
    """Normalize a column name using the same rules as `slug`."""
    result = name.lower()
    for pattern, replacement in _SLUG_STEPS:
        result = re.sub(pattern, replacement, result)
    return result


def format_amount(amount: Column, suffix: str) -> Column:
    """A fixed-point amount in the largest unit it reaches, like `1,250.00 billion credits`."""
    integer_part = F.floor(amount).cast("decimal(20,0)")
    unit_cases = [
        F.when(
            amount >= 10**power,
            F.concat(
                F.format_number(F.round(integer_part, 2 - power) / 10**power, 2),
                F.lit(f" {unit}"),
            ),
        )
        for power, unit in _AMOUNT_UNITS
    ]
    formatted = F.coalesce(*unit_cases, F.format_number(F.round(amount, 0), 0))
    return F.coalesce(F.concat(formatted, F.lit(f" {suffix}")), F.lit("unknown"))
