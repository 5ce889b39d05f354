"""Convert small query results to values, literals and scalar subqueries for use in other queries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def collect_bounded(df: DataFrame, most_rows: int = 10_000) -> list[Row]:
    """Collect a small DataFrame. Raise ValueError rather than truncate if it exceeds `most_rows` rows."""
    rows = df.take(most_rows + 1)
    if len(rows) > most_rows:
        raise ValueError(f"the result has more than {most_rows} rows")
    return rows


def collect_scalar(df: DataFrame, default: Any = None) -> Any:
    """Return the first column of the first row, or `default` if the DataFrame is empty."""
    row = df.first()
    return default if row is None else row[0]


def to_array_literal(df: DataFrame, most_rows: int = 10_000) -> Column:
    """Convert a lookup table to a literal array of structs that can be exploded alongside other rows.

    Raises ValueError if the table has more than `most_rows` rows.
    """
    json_rows = [
        row[0]
        for row in collect_bounded(df.select(F.to_json(F.struct("*"))), most_rows)
    ]
    return F.from_json(F.lit(f"[{','.join(json_rows)}]"), ArrayType(df.schema))


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()
