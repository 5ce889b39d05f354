"""Column selection, union, pivot, unpivot and explode helpers. Column lists are case-insensitive."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.text import slugify_name
from lorehouse.functions.values import named


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names that are not in `excluded`."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def star(
    df: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return all columns except `excluded`, aliased with `prefix` and `suffix`."""
    return [
        named(name).alias(f"{prefix}{name}{suffix}")
        for name in columns_except(df, excluded)
    ]


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(named(name), F.lit("")) for name in string_columns}
    )


def unnest(
    df: DataFrame,
    array_column: Column | str,
    output_column: str,
    *keep_columns: Column | str,
) -> DataFrame:
    """Explode the non-null elements of `array_column` into `output_column`, alongside `keep_columns`.

    Uses `explode_outer` because, for a plain `explode`, Spark infers a filter on the array size and
    pushes it down, causing a JSON array to be parsed three times.
    """
    return df.select(
        *keep_columns, F.explode_outer(array_column).alias(output_column)
    ).filter(F.isnotnull(output_column))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rule_matches(
    df: DataFrame,
    rules: Mapping[str, Column],
    label_column: str,
    *keep_columns: Column | str,
) -> DataFrame:
    """Return one row per input row and matching rule, labelled in `label_column`. Rules are evaluated in one pass."""
    matched_labels = F.array(
        *[F.when(condition, label) for label, condition in rules.items()]
    )
    exploded_df = unnest(df, matched_labels, label_column, *keep_columns)
    return exploded_df.select(label_column, *exploded_df.columns[:-1])


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union tables with different schemas by column name, tagging each row with its source table.

    Pass either `include` or `exclude` to select columns. `types` overrides column types, and
    `where` filters each table before the union.
    """
    if include and exclude:
        raise ValueError("give the columns to include or those to exclude, not both")
    canonical_names: dict[str, str] = {}
    for df in tables.values():
        for name in columns_except(df, exclude):
            canonical_names.setdefault(name.lower(), name)
    selected_names = (
        [name.lower() for name in include if name.lower() in canonical_names]
        if include
        else list(canonical_names)
    )
    if not selected_names:
        raise ValueError("the tables have no columns to stack")
    type_overrides = {name.lower(): dtype for name, dtype in (types or {}).items()}

    def conform_column(name: str) -> Column:
        dtype = type_overrides.get(name.lower())
        return (named(name).cast(dtype) if dtype else named(name)).alias(
            canonical_names[name.lower()]
        )

    def prepare_table(table_name: str, df: DataFrame) -> DataFrame:
        columns = [
            conform_column(name)
            for name in df.columns
            if name.lower() in selected_names
        ]
        return (df if where is None else df.filter(where)).select(
            F.lit(table_name).alias("_origin"), *columns
        )

    source_tag = [F.col("_origin").alias(source_column)] if source_column else []
    unioned_df = union_by_name(
        prepare_table(table_name, df) for table_name, df in tables.items()
    )
    return unioned_df.select(
        *source_tag, *[named(canonical_names[name]) for name in selected_names]
    )


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_column: str,
    values: Sequence[Any],
    agg_func: Callable[[Column], Column] = F.sum,
    then: Any = 1,
    otherwise: Any = 0,
    compare: Callable[[Column, Any], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Pivot to one column per value, aggregating `then` where `pivot_column` matches and `otherwise` elsewhere.

    By default this counts matching rows, returning 0 if there are none. Column names are the slugified values.
    """
    output_names = [prefix + slugify_name(str(value)) + suffix for value in values]
    if len(set(output_names)) < len(output_names):
        raise ValueError(f"pivot values give the same column name: {output_names}")
    agg_exprs = [
        agg_func(F.when(compare(F.col(pivot_column), value), then).otherwise(otherwise))
        for value in values
    ]
    return df.groupBy(*group_by).agg(
        *[expr.alias(name) for expr, name in zip(agg_exprs, output_names, strict=True)]
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str],
    remove: Sequence[str] = (),
    name_column: str = "field_name",
    value_column: str = "field_value",
    value_type: str = "string",
) -> DataFrame:
    """Unpivot all columns not in `keep` or `remove` into name/value rows, preserving nulls."""
    unpivot_columns = [
        named(name).cast(value_type).alias(name)
        for name in columns_except(df, [*keep, *remove])
    ]
    return df.unpivot(list(keep), unpivot_columns, name_column, value_column)
