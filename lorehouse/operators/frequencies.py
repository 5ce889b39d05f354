"""Find a column's most frequent values, for example to choose pivot columns or accepted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.ordering import top


def frequent_values(
    df: DataFrame, column: str, limit: int, where: Column | str | None = None
) -> DataFrame:
    """Return the `limit` most frequent values, breaking ties by ascending value with nulls last."""
    filtered = df if where is None else df.filter(where)
    value_counts = filtered.groupBy(F.col(column).alias("column_value")).agg(
        F.count("*").alias("occurrences")
    )
    return top(
        value_counts, limit, F.desc("occurrences"), F.asc_nulls_last("column_value")
    )
