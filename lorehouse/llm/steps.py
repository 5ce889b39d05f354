"""Spark helpers for the operators: materialization, batched Arrow UDFs, and temporary column names."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import lorehouse
from lorehouse.session import get_rows_per_task
from lorehouse.sources.files import HadoopDirectory
from lorehouse.sources.scratch import (
    materialize,
    materialize_measured,
    new_scratch_path,
)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of text per batch, small enough for the derived arrays to fit in the CPU cache.
BATCH_BYTES = 2**19

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, letting Spark clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame of narrow rows, like `store`, and count the rows matching `condition`.

    The result is coalesced based on its row count, so iterative jobs run fewer tasks as the data shrinks.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        materialized, metrics = materialize_measured(
            df, met=F.count_if(condition), all=F.count("*")
        )
    return (
        materialized.coalesce(metrics["all"] // get_rows_per_task(df.sparkSession) + 1),
        metrics["met"],
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so they do not need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(lorehouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    staging_dir = HadoopDirectory(spark, new_scratch_path(spark, "code"))
    staging_dir.create("lorehouse-workers.zip", buffer.getvalue())
    context.addPyFile(staging_dir.path_of("lorehouse-workers.zip"))
    _contexts_with_package.add(context)


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string (a data type or a field list) to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies `func` to Arrow arrays."""
    return _make_iterator_udf(spark, lambda *columns: [func(*columns)], return_type)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Any],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create a batched UDF whose first argument is a text column.

    `func` receives about `batch_bytes` of whole texts per call, as a list of UTF-8 byte strings (empty
    for nulls), plus an Arrow array for each additional argument. It must return one value per text.
    """
    result_type = arrow_type(return_type)

    def apply_in_batches(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[pa.Array]:
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
        ):
            yield pa.array(
                func(
                    texts[start:end].to_pylist(),
                    *[col[start:end] for col in extra_cols],
                ),
                result_type,
            )

    return _make_iterator_udf(spark, apply_in_batches, return_type)


def _make_iterator_udf(
    spark: SparkSession, func: Callable[..., Iterable[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an iterator UDF that streams results back to Spark as `func` yields them.

    The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for a filter on its result.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(*batch) if isinstance(batch, tuple) else func(batch)
            # Workers are reused across tasks, and Arrow would otherwise retain the memory of the largest batch.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
