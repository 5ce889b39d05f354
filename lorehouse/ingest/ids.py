"""Generate numeric ids for records that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.keys import code_id
from lorehouse.functions.values import whole_number
from lorehouse.ingest.records import get_latest_records, untag_value
from lorehouse.operators.constants import collect_bounded
from lorehouse.operators.ordering import with_prefix_sums
from lorehouse.operators.reshape import union_by_name
from lorehouse.sources.scratch import materialize

CODE_ORIGIN = "code:"


def with_position_ids(distinct_records: DataFrame) -> DataFrame:
    """Set `id` to each record's zero-based position within its pull."""
    return with_prefix_sums(
        distinct_records.drop("id"),
        F.lit(1),
        {"id": ["response_id", "place"]},
        by=["pull_no"],
    )


def with_generated_ids(distinct_records: DataFrame) -> DataFrame:
    """Generate ids for pulls without numeric ids, from each record's code or, if the pull has no codes, its position.

    `_id_origin` is `code:<code>` or `position`. Within a pull, the first record for each code is kept,
    and records without a code are dropped if any other record has one.
    """
    code = untag_value(F.col("fields")["code"])
    records_with_code = distinct_records.filter(code.isNotNull())
    pulls_with_codes = [
        row.pull_no
        for row in collect_bounded(records_with_code.select("pull_no").distinct())
    ]
    code_ids_df = records_with_code.withColumns(
        {"id": code_id(code), "_id_origin": F.concat(F.lit(CODE_ORIGIN), code)}
    )
    position_ids_df = with_position_ids(
        distinct_records.filter(~F.col("pull_no").isin(pulls_with_codes))
    )
    return union_by_name(
        [
            get_latest_records(code_ids_df, "pull_no", "_id_origin"),
            position_ids_df.withColumn("_id_origin", F.lit("position")),
        ]
    )


def code_ids(distinct_records: DataFrame) -> DataFrame:
    """Return one row per `code` with its id and a flag for id collisions.

    If all codes are numeric, they are used as the ids; otherwise all are hashed.
    """
    counts_df = materialize(
        distinct_records.groupBy("code").agg(F.count("*").alias("record_count"))
    )
    codes_df = counts_df.filter(F.isnotnull("code"))
    all_numeric = codes_df.agg(F.every(whole_number("code").isNotNull())).scalar()
    ids_df = codes_df.select(
        "code",
        F.when(all_numeric, whole_number("code"))
        .otherwise(code_id("code"))
        .alias("id"),
        "record_count",
    )
    # Codes are already distinct, so each window partition holds only the few that share an id.
    return ids_df.withColumn(
        "collides", F.count("*").over(Window.partitionBy("id")) > 1
    )
