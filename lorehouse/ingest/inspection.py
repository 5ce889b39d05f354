"""Pre-load checks on landed responses: validation, schema discovery and missing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arrays import evaluate_once, first_of_each
from lorehouse.functions.documents import read_json
from lorehouse.functions.rules import first_match
from lorehouse.functions.values import whole_number
from lorehouse.ingest.records import (
    filter_successful_responses,
    parse_envelope,
    is_nested,
    records,
    extract_tagged_records,
    table_name,
)
from lorehouse.operators.merge import deduplicate
from lorehouse.operators.reshape import union_by_name, unnest
from lorehouse.sources.scratch import materialize
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import repartition_small_input

ACCEPTED_OUTCOMES = ("ok", "listing")


def with_outcomes(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add each one's copy count, record counts and validation outcome."""
    status = F.col("http_status")

    def count_records(record_entries: Column) -> Column:
        without_numeric_id = F.filter(
            record_entries, lambda entry: whole_number(entry["id_text"]).isNull()
        )
        return F.struct(
            F.size(record_entries).cast("bigint").alias("record_count"),
            F.size(without_numeric_id).cast("bigint").alias("without_numeric_id"),
        )

    entries = F.when((status == 200) & (F.col("kind") == "data"), parse_envelope())
    valid_entries = F.coalesce(
        F.filter(entries, lambda entry: entry["fields"].isNotNull()), F.array()
    )
    outcome = first_match(
        [
            (status.isNull(), "no_answer"),
            (status != 200, "http_error"),
            (F.col("record_count") > 0, "ok"),
            (F.coalesce("body", F.lit("")) == "", "empty_body"),
            (read_json("body", "struct<message:string>").isNull(), "bad_json"),
            (F.col("kind") == "listing", "listing"),
        ],
        "no_records",
    )
    return (
        _deduplicate_responses(responses)
        .select("*", F.inline(F.array(evaluate_once(valid_entries, count_records))))
        .withColumn("outcome", outcome)
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with a `copies` count. Only duplicated responses go through deduplication."""
    counts_df = responses.groupBy("response_id").agg(F.count("*").alias("copies"))
    duplicate_ids_df = materialize(counts_df.filter(F.col("copies") > 1))
    unique_df = responses.join(duplicate_ids_df, "response_id", "left_anti").withColumn(
        "copies", F.lit(1)
    )
    return union_by_name(
        [
            unique_df,
            deduplicate(
                responses.join(duplicate_ids_df, "response_id"),
                ["response_id"],
                ["landed_at"],
            ),
        ]
    )


def triage(
    responses: DataFrame, store: TableStore, table: str = "responses"
) -> DataFrame:
    """Sort the responses, in one pass, into the folders `verdict=accepted` and `verdict=quarantine`."""
    verdict = F.when(F.col("outcome").isin(*ACCEPTED_OUTCOMES), "accepted").otherwise(
        "quarantine"
    )
    draft = store.draft(
        table,
        with_outcomes(responses).withColumn("verdict", verdict),
        partition_by="verdict",
    )
    return store.read(store.publish(draft))


def field_history(responses: DataFrame) -> DataFrame:
    """Report the storage type, pull range and type drift of each field in each raw table.

    Each record is reduced to a schema signature: its field names and whether each is nested. Only
    signatures are shuffled, and since few are distinct, they are counted before being exploded into fields.
    """
    signature = F.to_json(
        F.transform_values("fields", lambda _, value: is_nested(value))
    )
    signatures_df = (
        extract_tagged_records(repartition_small_input(responses))
        .select(
            "response_id", "place", table_name(), "pull_no", signature.alias("outline")
        )
        .distinct()
        .groupBy("table_name", "pull_no", "outline")
        .agg(F.count("*").alias("records"))
    )
    entries = first_of_each(
        F.map_entries(F.from_json("outline", "map<string,boolean>")),
        lambda entry: entry["key"],
    )
    fields_df = signatures_df.select("*", F.inline(entries).alias("key", "nested"))
    first_nested_pull = F.min(F.when(F.col("nested"), F.col("pull_no")))
    return (
        fields_df.filter(F.col("key") != "id")
        .groupBy("table_name", F.col("key").alias("column_name"))
        .agg(
            F.when(first_nested_pull == F.min("pull_no"), "json")
            .otherwise("text")
            .alias("column_type"),
            F.min("pull_no").alias("first_pull"),
            F.max("pull_no").alias("last_pull"),
            F.coalesce(first_nested_pull > F.min("pull_no"), F.lit(False)).alias(
                "drifted"
            ),
            F.sum(F.when(F.isnotnull("nested"), F.col("records")).otherwise(0)).alias(
                "filled_count"
            ),
        )
    )


def missing_details(responses: DataFrame) -> DataFrame:
    """Return the ids that a pull listed but did not fetch, with the most recent earlier pull that fetched each."""
    pull_keys = ["api_source", "endpoint", "pull_no"]
    uids = read_json("body", "struct<results:array<struct<uid:string>>>")["results"][
        "uid"
    ]
    listed_df = unnest(
        filter_successful_responses(responses, "listing"), uids, "uid", *pull_keys
    ).select(*pull_keys, whole_number("uid").alias("id"), F.lit(False).alias("fetched"))
    fetched_df = records(repartition_small_input(responses)).select(
        *pull_keys, "id", F.lit(True).alias("fetched")
    )
    # Both sets hold pull numbers, so they stay small however often an id was fetched.
    pulls_df = (
        listed_df.unionByName(fetched_df)
        .filter(F.isnotnull("id"))
        .groupBy("api_source", "endpoint", "id")
        .agg(
            F.collect_set("pull_no").alias("all_pulls"),
            F.collect_set(F.when(F.col("fetched"), F.col("pull_no"))).alias(
                "good_pulls"
            ),
        )
    )
    missing_df = pulls_df.withColumn(
        "pull_no", F.explode(F.array_except("all_pulls", "good_pulls"))
    )
    last_good_pull = F.array_max(
        F.filter("good_pulls", lambda pull: pull < F.col("pull_no"))
    )
    return missing_df.select(*pull_keys, "id", last_good_pull.alias("last_good_pull"))
