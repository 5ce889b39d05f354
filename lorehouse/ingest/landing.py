"""Read the landing directory as one row per landed HTTP response."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lorehouse.sources.tables import SCHEMAS

# Spark format and reader options for each landing file layout.
LAYOUTS = {
    "parquet": ("parquet", {}),
    # Each file holds one response or an array of responses, and may span multiple lines.
    "json": ("json", {"multiLine": "true", "mode": "FAILFAST"}),
    # Each file holds one response per line.
    "jsonl": ("json", {"mode": "FAILFAST"}),
    # Each file is the body of a successful response: api_source=*/endpoint=*/kind=*/pull_no=*/<response_id>.json
    "bodies": ("text", {"wholetext": "true"}),
}

_BODY_FILE_SCHEMA = (
    "value string, api_source string, endpoint string, kind string, pull_no int"
)


def read_landing(
    spark: SparkSession, landing_dir: str, layout: str = "parquet"
) -> DataFrame:
    """Read all landed responses using the declared schema."""
    return _load(spark.read, landing_dir, layout)


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int, layout: str = "parquet"
) -> DataFrame:
    """Stream landed responses as new files arrive."""
    return _load(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        landing_dir,
        layout,
    )


def _load(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, layout: str
) -> DataFrame:
    file_format, options = LAYOUTS[layout]
    if layout != "bodies":
        return reader.load(
            str(landing_dir), file_format, SCHEMAS["api_responses"], **options
        )
    metadata = F.col("_metadata")
    return reader.load(
        str(landing_dir), file_format, _BODY_FILE_SCHEMA, **options
    ).select(
        F.substring_index(metadata["file_name"], ".", 1)
        .cast("bigint")
        .alias("response_id"),
        "api_source",
        "endpoint",
        "kind",
        "pull_no",
        metadata["file_path"].alias("url"),
        metadata["file_modification_time"].alias("fetched_at"),
        metadata["file_modification_time"].alias("landed_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
