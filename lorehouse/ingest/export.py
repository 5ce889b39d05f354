"""Export a source's records as CSV files that round-trip without loss."""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lorehouse.functions.values import named
from lorehouse.ingest.deliveries import ROW_KEY, TableBatch, deliveries
from lorehouse.ingest.records import get_latest_records
from lorehouse.session import run_concurrently
from lorehouse.sources.files import HadoopDirectory
from lorehouse.sources.store import VersionedOutput

# RFC 4180 quoting. A fixed line separator keeps the reader from rewriting line breaks inside values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_source(responses: DataFrame, source: str, export_dir: str) -> str:
    """Write the latest record for each id as CSV, with one directory per endpoint that has records.

    The directories form a new version of `<export_dir>/<source>`, which atomically replaces the
    previous export once all writes complete. Returns the new version's path.
    """
    spark = responses.sparkSession
    exports = VersionedOutput(HadoopDirectory(spark, export_dir), source)
    version = exports.unused()

    def write_batch(batch: TableBatch) -> tuple[str, dict[str, str]]:
        if pulls_without_ids := batch.unnumbered_pulls - batch.pulls:
            batch = batch.with_generated(
                batch.unnumbered.filter(F.col("pull_no").isin(*pulls_without_ids))
            )
        column_names = {column.field: column.name for column in batch.columns}
        df = replace(batch, records=get_latest_records(batch.records, *ROW_KEY)).rows(
            batch.columns
        )
        df = df.select("id", *map(named, column_names.values()), "_id_origin")
        df.write.options(**CSV_OPTIONS).csv(_export_path(exports, version, batch.table))
        return batch.table, column_names

    tables = dict(run_concurrently(spark, write_batch, deliveries(responses, source)))
    exports.finish(version, {"version": version, "tables": tables})
    return exports.path(version)


def read_export(
    spark: SparkSession, export_dir: str, source: str, endpoint: str, *fields: str
) -> DataFrame:
    """Read the given fields from an endpoint's export, skipping rows with generated ids. Empty strings become null."""
    exports = VersionedOutput(HadoopDirectory(spark, export_dir), source)
    manifest = exports.latest_manifest()
    if manifest is None:
        raise LookupError(f"no export of {source!r} in {export_dir}")
    table = f"{source}_{endpoint}"
    column_names = manifest["tables"].get(table)
    if column_names is None:
        df, column_names = spark.range(0), {}
    else:
        string_fields = [
            StructField(name, StringType())
            for name in (*column_names.values(), "_id_origin")
        ]
        reader = spark.read.schema(
            StructType([StructField("id", LongType()), *string_fields])
        ).options(**CSV_OPTIONS)
        df = reader.csv(_export_path(exports, manifest["version"], table)).filter(
            F.isnull("_id_origin")
        )
    values = [
        (
            F.nullif(named(column_names[name]), F.lit(""))
            if name in column_names
            else F.lit(None)
        )
        for name in fields
    ]
    return df.select(
        "id",
        *[
            value.cast("string").alias(name)
            for value, name in zip(values, fields, strict=True)
        ],
    )


def _export_path(exports: VersionedOutput, version: str, table: str) -> str:
    return f"{exports.path(version)}/{quote(table, safe='')}"
