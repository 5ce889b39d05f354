"""Infer types and not-null checks for raw string columns, as a starting point for a new staging view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.documents import read_json
from lorehouse.functions.rules import first_match
from lorehouse.functions.text import PLACEHOLDERS
from lorehouse.functions.values import decimal_number, instant, iso_date, whole_number
from lorehouse.operators.reshape import pivot, union_tables, unpivot

VALUE_TYPES = (
    "null",
    "placeholder",
    "whole_number",
    "decimal",
    "date",
    "instant",
    "json",
    "text",
)
MISSING_VALUE_TOKENS = (*PLACEHOLDERS, "n/a", "NaN")

# The value types that each column type accepts, narrowest column type first.
CANDIDATE_TYPES = {
    "bigint": ["whole_number"],
    "double": ["whole_number", "decimal"],
    "date": ["date"],
    "timestamp": ["instant"],
    "json": ["json"],
}


def infer_value_type(column: str) -> Column:
    """Classify each string value as the first matching type in `VALUE_TYPES`."""
    text = F.col(column)
    looks_like_json = text.startswith("[") | text.startswith("{")
    return first_match(
        [
            (text.isNull(), "null"),
            (text.isin(*MISSING_VALUE_TOKENS), "placeholder"),
            (whole_number(text).isNotNull(), "whole_number"),
            (decimal_number(text).isNotNull(), "decimal"),
            (iso_date(text).isNotNull(), "date"),
            (instant(text).isNotNull(), "instant"),
            (looks_like_json & read_json(column, "string").isNotNull(), "json"),
        ],
        "text",
    )


def suggest_column_types(
    tables: Mapping[str, DataFrame], min_percent: int = 90
) -> DataFrame:
    """Count value types per table and column (except `id`), and suggest a column type and not-null check.

    The suggested type is the narrowest one that parses at least `min_percent` percent of the non-missing values.
    """
    unpivoted = union_tables(
        {
            name: unpivot(df, [], ["id"], "column_name", "value")
            for name, df in tables.items()
        },
        source_column="table_name",
    )
    type_counts = unpivoted.groupBy(
        "table_name", "column_name", infer_value_type("value").alias("reading")
    ).count()
    profiles = pivot(
        type_counts,
        ["table_name", "column_name"],
        "reading",
        VALUE_TYPES,
        then=F.col("count"),
        suffix="_count",
    )

    def sum_counts(value_types: list[str]) -> Column:
        return sum(F.col(f"{value_type}_count") for value_type in value_types)

    non_missing_count = sum_counts(
        [
            value_type
            for value_type in VALUE_TYPES
            if value_type not in ("null", "placeholder")
        ]
    )
    type_rules = [
        (100 * sum_counts(value_types) >= min_percent * non_missing_count, dtype)
        for dtype, value_types in CANDIDATE_TYPES.items()
    ]
    return profiles.withColumns(
        {
            "suggested_type": first_match(
                [(non_missing_count == 0, "string"), *type_rules], "string"
            ),
            "suggest_not_null": F.col("null_count") + F.col("placeholder_count") == 0,
        }
    )
