"""Ingest jobs over the tables in `data_dir`. Anything they write goes to the checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.documents import json_field
from lorehouse.ingest import export, ids, inspection, loader, saga
from lorehouse.ingest.records import field, records
from lorehouse.operators.constants import collect_bounded
from lorehouse.sources.scratch import materialize, new_scratch_path
from lorehouse.sources.store import create_scratch_store
from lorehouse.sources.tables import read_table, get_table_path


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses and return the current record's lineage for each id in every raw table."""
    store = create_scratch_store(spark, "raw")
    loader.load_landing(
        spark, get_table_path(data_dir, "api_responses"), store.folder.path
    )
    return loader.read_current_records(store)


def load_pulls_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one pull at a time, even-numbered pulls first, and return every stored value."""
    store = create_scratch_store(spark, "raw")
    responses = read_table(spark, data_dir, "api_responses")
    pulls = [
        row.pull_no for row in collect_bounded(responses.select("pull_no").distinct())
    ]
    for pull in sorted(pulls, key=lambda pull_no: (pull_no % 2, pull_no)):
        loader.load_responses(responses.filter(F.col("pull_no") == pull), store)
    return loader.read_stored_cells(store)


def load_items_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `creatures` source's items, whose schema changes between pulls."""
    store = create_scratch_store(spark, "raw")
    item_responses = read_table(spark, data_dir, "api_responses").filter(
        F.col("endpoint") == "items"
    )
    text_fields = ["name", "cost", "fling_power", "rarity"]
    loader.load_responses(item_responses, store, "creatures", whole_fields=text_fields)
    return loader.read_raw(
        store, "creatures_items", *text_fields, "shop", documents=["category"]
    ).select(
        "id",
        *text_fields,
        "shop",
        json_field("category", "name").alias("category_name"),
        F.col("pull_no").alias("last_pull"),
    )


def merge_people_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed people records into a copy of the raw table and report the merge action for each row."""
    stored_df, responses = (
        read_table(spark, data_dir, name) for name in ("raw_people", "api_responses")
    )
    return saga.merge_people(
        stored_df, responses, create_scratch_store(spark, "raw")
    ).select("id", *saga.PERSON_FIELDS, "action")


def export_cards_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the `cards` source as CSV files and read the cards back."""
    export_dir = new_scratch_path(spark, "export")
    export.export_source(
        read_table(spark, data_dir, "api_responses"), "cards", export_dir
    )
    fields = ["code", "title", "type_code", "cost", "uniqueness", "text"]
    return export.read_export(
        spark, export_dir, "cards", "cards", *fields
    ).withColumnRenamed("text", "card_text")


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as accepted or quarantined, with the reason for each."""
    validated_df = inspection.triage(
        read_table(spark, data_dir, "api_responses"),
        create_scratch_store(spark, "triage"),
    )
    return validated_df.select(
        "response_id", "copies", "outcome", "record_count", "without_numeric_id"
    )


def discover_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw table's columns and report schema drift between pulls."""
    return inspection.field_history(read_table(spark, data_dir, "api_responses"))


def find_missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that a pull listed but failed to fetch."""
    return inspection.missing_details(read_table(spark, data_dir, "api_responses"))


def assign_position_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids by position within the pull to card rulings, which have neither an id nor a code."""
    rulings = records(read_table(spark, data_dir, "api_responses"), "cards", "rulings")
    distinct_rulings = materialize(
        rulings.select("pull_no", "response_id", "place", field("title")).distinct()
    )
    return ids.with_position_ids(distinct_rulings).select(
        "pull_no", "id", "response_id", "title"
    )


def assign_code_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable numeric ids to card cycles, which only have string codes."""
    cycles = records(read_table(spark, data_dir, "api_responses"), "cards", "cycles")
    return ids.code_ids(cycles.select("response_id", "place", field("code")).distinct())
