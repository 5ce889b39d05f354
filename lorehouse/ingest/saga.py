"""Loaders for saga endpoints whose target tables have a custom schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.links import extract_link_ids, extract_link_id
from lorehouse.ingest.deliveries import RawColumn, deliveries, evolve_schema
from lorehouse.ingest.records import (
    field,
    is_nested,
    get_latest_records,
    untag_value,
    extract_tagged_records,
    select_record_versions,
)
from lorehouse.operators.merge import upsert
from lorehouse.sources.store import TableStore

# Film fields stored as text, and film fields that hold arrays of links.
FILM_TEXT_FIELDS = ("title", "episode_id", "release_date", "url")
FILM_ARRAY_FIELDS = ("characters", "planets", "starships", "vehicles", "species")

# Person fields used for change detection: text fields (kept as text even if they look like links) and one link.
PERSON_TEXT_FIELDS = ("name", "height", "mass", "gender")
PERSON_FIELDS = (*PERSON_TEXT_FIELDS, "homeworld")


def person_fields() -> list[Column]:
    """Return `PERSON_FIELDS` as string columns, with the homeworld link reduced to its id."""
    return [
        *map(field, PERSON_TEXT_FIELDS),
        extract_link_id(field("homeworld"), "saga").alias("homeworld"),
    ]


def load_film_table(
    responses: DataFrame, store: TableStore, table: str = "films"
) -> DataFrame:
    """Save the latest record for each film, converting its arrays of links to arrays of ids."""
    films_df = get_latest_records(
        select_record_versions(
            extract_tagged_records(responses, "saga", "films"), "fields"
        ),
        "id",
    )
    text_columns = {name: untag_value(field(name)) for name in FILM_TEXT_FIELDS}
    array_columns = {
        name: F.when(is_nested(field(name)), untag_value(field(name)))
        for name in FILM_ARRAY_FIELDS
    }
    id_columns = {name: extract_link_ids(name, "saga") for name in FILM_ARRAY_FIELDS}
    return store.save(
        table,
        films_df.withColumns(text_columns | array_columns)
        .withColumns(id_columns)
        .select("id", *text_columns, *id_columns),
    )


def merge_people(
    target_df: DataFrame,
    responses: DataFrame,
    store: TableStore,
    table: str = "raw_people",
) -> DataFrame:
    """Upsert the latest landed record for each person into `target_df` and publish the result.

    Returns the new table with each row's merge outcome in `action`, a column omitted from the published table.
    """
    previous_snapshot = store.current(table)
    field_mapping = {name: name for name in target_df.columns} | (
        previous_snapshot.notes["fields"] if previous_snapshot else {}
    )
    merged_df = target_df.withColumn("action", F.lit("kept"))
    for delivery in deliveries(
        responses.filter(F.col("endpoint") == "people"), "saga", per_pull=False
    ):
        existing_columns = [
            RawColumn(source_field, name, False, [])
            for name, source_field in field_mapping.items()
        ]
        columns = evolve_schema(existing_columns, delivery.columns, reserved=["action"])
        update_columns = [
            column
            for column in columns
            if column.pulls or column.field in PERSON_FIELDS
        ]
        people_df = delivery.rows(update_columns, whole_fields=PERSON_TEXT_FIELDS).drop(
            "_id_origin"
        )
        merged_df = upsert(target_df, people_df, "id", compared=PERSON_FIELDS)
        field_mapping = {column.name: column.field for column in columns}
    draft = store.draft(table, merged_df)
    store.publish(draft.without("action"), fields=field_mapping)
    return store.read(draft)
