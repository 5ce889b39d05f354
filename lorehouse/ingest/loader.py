"""Upsert landed records into one raw table per source and endpoint.

For each id it contains, a pull overwrites exactly the columns present in that pull. Columns are
added as they appear and are never dropped or retyped. Each row tracks its source record in each
pull, and the table metadata tracks which pulls contained each column. This lets a load process any
number of pulls in a single pass, and pulls may arrive together, in parts, late or more than once.
Files are range-partitioned by id, and a load rewrites only the affected files.

A generated id depends on all records in its pull, so records without numeric ids are also stored
unmodified in a side table. Their ids are regenerated whenever more of them arrive.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.arrays import evaluate_once, first_of_each
from lorehouse.functions.documents import read_json
from lorehouse.functions.values import named
from lorehouse.ingest.deliveries import (
    ROW_KEY,
    TableBatch,
    RawColumn,
    TooManyFields,
    deliveries,
    evolve_schema,
)
from lorehouse.ingest.ids import CODE_ORIGIN
from lorehouse.ingest.landing import read_landing
from lorehouse.operators.merge import deduplicate
from lorehouse.operators.reshape import union_by_name
from lorehouse.session import run_concurrently
from lorehouse.sources.store import Snapshot, TableStore, VersionedOutput
from lorehouse.sources.tables import create_inline_table

log = logging.getLogger(__name__)

# The directory, alongside the tables, where each load records its results.
LOAD_LOG = "_loads"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one table, including the reason if the load was rejected."""

    table: str
    records_loaded: int
    row_count: int
    added_columns: list[str]
    refusal: str | None = None


def load_landing(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, layout: str = "parquet"
) -> list[LoadResult]:
    """Load everything in the landing directory into the warehouse's raw tables."""
    return load_responses(
        read_landing(spark, landing_dir, layout), TableStore(spark, warehouse_dir)
    )


def load_responses(
    responses: DataFrame,
    store: TableStore,
    source: str | None = None,
    whole_fields: Collection[str] = (),
) -> list[LoadResult]:
    """Upsert the responses' records and log the counts. Each table is updated atomically.

    Links are replaced with ids, except in `whole_fields`. A rejected table does not block the others.
    """

    def load_table(batch: TableBatch) -> LoadResult:
        snapshot = store.current(batch.table)
        try:
            result = _load_batch(batch, snapshot, store, whole_fields)
        except TooManyFields as error:
            log.error("%s", error)
            return LoadResult(
                batch.table, 0, snapshot.row_count if snapshot else 0, [], str(error)
            )
        log.info(
            "loaded %d records into %s, now %d rows",
            result.records_loaded,
            result.table,
            result.row_count,
        )
        return result

    results = run_concurrently(store.spark, load_table, deliveries(responses, source))
    load_log = VersionedOutput(store.folder, LOAD_LOG)
    load_log.finish(load_log.unused(), {"tables": list(map(asdict, results))})
    return results


def read_raw(
    store: TableStore,
    table: str,
    *fields: str,
    documents: Sequence[str] = (),
    keep_retired: bool = True,
) -> DataFrame:
    """Read the given fields as strings, plus lineage columns, for a raw table's rows with source-provided ids.

    Fields in `documents` keep their stored JSON encoding for further parsing. If `keep_retired` is
    false, values that predate the row's latest pull are null. Unknown fields are always null, and a
    table that was never loaded is empty.
    """
    snapshot = store.current(table)
    if snapshot is None:
        history_type = "array<struct<pull_no:int,response_id:bigint>>"
        df = store.spark.range(0).withColumn("_pulls", F.lit(None).cast(history_type))
    else:
        df = store.read(snapshot).filter(F.isnull("_id_origin"))
    columns_by_field = {
        column.field: column for column in _get_snapshot_columns(snapshot)
    }
    latest_record = F.element_at("_pulls", -1)

    def get_field_value(field: str) -> Column:
        if field not in columns_by_field:
            return F.lit(None).cast("string")
        column = columns_by_field[field]
        value = (
            named(column.name) if field in documents else _stored_value_as_text(column)
        )
        return (
            value
            if keep_retired
            else F.when(latest_record["pull_no"].isin(column.pulls), value)
        )

    return df.select(
        "id",
        *[get_field_value(field).alias(field) for field in (*fields, *documents)],
        latest_record["pull_no"].alias("pull_no"),
        latest_record["response_id"].alias("response_id"),
        F.size("_pulls").cast("bigint").alias("pulls_seen"),
    )


def read_current_records(store: TableStore) -> DataFrame:
    """Return the current record's lineage and the pull count for each id in every raw table."""
    tables = store.tables() or ["never_loaded"]
    return union_by_name(
        read_raw(store, table).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )


def read_stored_cells(store: TableStore) -> DataFrame:
    """Return every non-null stored value as a string, with one row per table, record and field.

    A record is identified by its id, or by the code its id was generated from. If a table's pulls use
    different kinds of id, one identifier can match two rows, and the later pull takes precedence.
    """
    code = F.when(
        F.col("_id_origin").startswith(CODE_ORIGIN),
        F.substr("_id_origin", F.lit(len(CODE_ORIGIN) + 1)),
    )
    record_id = F.coalesce(code, F.col("id").cast("string")).alias("record_id")
    cell_type = "array<struct<column_name:string,stored_value:string,pull_no:int>>"

    def unpivot_table(table: str) -> DataFrame:
        snapshot = store.current(table)
        cell_structs = [
            F.struct(
                F.lit(column.field),
                _stored_value_as_text(column),
                _latest_record_in_pulls(column.pulls)["pull_no"],
            )
            for column in _get_snapshot_columns(snapshot)
        ]
        cells = F.concat(
            F.array().cast(cell_type),
            *[F.array(cell).cast(cell_type) for cell in cell_structs],
        )
        df = store.read(snapshot).select(
            F.lit(table).alias("table_name"), record_id, F.inline(cells)
        )
        if snapshot.notes.get("unnumbered"):
            df = deduplicate(df, ["record_id", "column_name"], [F.desc("pull_no")])
        return df.drop("pull_no").filter(F.isnotnull("stored_value"))

    empty_df = create_inline_table(
        store.spark,
        [],
        "table_name string, record_id string, column_name string, stored_value string",
    )
    return union_by_name([empty_df, *map(unpivot_table, store.tables())])


def _get_snapshot_columns(snapshot: Snapshot | None) -> list[RawColumn]:
    return (
        [RawColumn(**column) for column in snapshot.notes["columns"]]
        if snapshot
        else []
    )


def _stored_value_as_text(column: RawColumn) -> Column:
    """Return a stored value as a string, decoding the scalars that JSON columns store as JSON strings."""
    value = named(column.name)
    return (
        F.when(value.startswith('"'), read_json(column.name, "string")).otherwise(value)
        if column.is_json
        else value
    )


def _load_batch(
    batch: TableBatch,
    snapshot: Snapshot | None,
    store: TableStore,
    whole_fields: Collection[str],
) -> LoadResult:
    """Upsert one batch into its raw table."""
    metadata = snapshot.notes if snapshot else {}
    numbered_pulls = batch.pulls.union(metadata.get("numbered_pulls", ()))
    previous_generated_pulls = frozenset(metadata.get("generated_pulls", ()))
    generated_pulls = (
        previous_generated_pulls | batch.unnumbered_pulls
    ) - numbered_pulls
    regenerate_ids = generated_pulls != previous_generated_pulls or bool(
        generated_pulls & batch.unnumbered_pulls
    )
    if not batch.pulls and not regenerate_ids:
        return LoadResult(batch.table, 0, snapshot.row_count, [])

    stored_columns, side_table_metadata = _get_snapshot_columns(snapshot), metadata.get(
        "unnumbered"
    )
    if regenerate_ids:
        stored_columns = [
            replace(column, pulls=sorted({*column.pulls} - previous_generated_pulls))
            for column in stored_columns
        ]
        unnumbered_df = union_by_name(
            [
                batch.unnumbered,
                *(
                    [store.read(Snapshot(**side_table_metadata))]
                    if side_table_metadata
                    else []
                ),
            ]
        )
        deduplicated_df = unnumbered_df.filter(
            F.col("pull_no").isin(*generated_pulls)
        ).dropDuplicates(["response_id", "place"])
        side_table_draft = store.draft(f"_unnumbered_{batch.table}", deduplicated_df)
        batch = batch.with_generated(store.read(side_table_draft))
        side_table_metadata = asdict(side_table_draft)

    columns = evolve_schema(stored_columns, batch.columns)
    history = F.array(F.struct("pull_no", "response_id", "place")).alias("_pulls")
    incoming_df = batch.rows(
        columns, history, quote_json=True, whole_fields=whole_fields
    )
    if snapshot is None:
        draft = store.draft(batch.table, _merge_candidates(incoming_df, columns))
    else:
        draft = _stage_upsert(
            store,
            snapshot,
            incoming_df,
            stored_columns,
            columns,
            F.isnotnull("_id_origin") & F.lit(regenerate_ids),
        )
    new_snapshot = store.publish(
        draft,
        columns=list(map(asdict, columns)),
        numbered_pulls=sorted(numbered_pulls),
        generated_pulls=sorted(generated_pulls),
        unnumbered=side_table_metadata,
    )
    return LoadResult(
        batch.table,
        batch.record_count,
        new_snapshot.row_count,
        [c.name for c in columns[len(stored_columns) :]],
    )


def _stage_upsert(
    store: TableStore,
    snapshot: Snapshot,
    incoming_df: DataFrame,
    stored_columns: list[RawColumn],
    columns: list[RawColumn],
    delete_condition: Column,
) -> Snapshot:
    """Stage a draft snapshot with the incoming rows merged in, reusing files that have no affected rows."""
    pulls_with_new_columns = {
        pull
        for old, new in zip(stored_columns, columns, strict=False)
        for pull in {*new.pulls} - {*old.pulls}
    }
    may_have_stale_values = F.exists(
        "_pulls", lambda entry: entry["pull_no"].isin(*pulls_with_new_columns)
    )

    def find_affected_rows(df: DataFrame) -> DataFrame:
        matched_df = df.join(incoming_df.select("id"), "id", "left_semi")
        return union_by_name(
            [matched_df, df.filter(delete_condition | may_have_stale_values)]
        )

    affected, unchanged = store.split(snapshot, find_affected_rows)
    stored_dfs = (
        [
            _clear_overwritten_values(
                store.read(affected).filter(~delete_condition), stored_columns, columns
            )
        ]
        if affected.parts
        else []
    )
    draft = store.draft(
        snapshot.table,
        _merge_candidates(union_by_name([incoming_df, *stored_dfs]), columns),
    )
    return replace(draft, parts=unchanged.parts | draft.parts)


def _latest_record_in_pulls(pulls: Iterable[int]) -> Column:
    """Return the row's latest `_pulls` entry among the given pulls."""
    return F.try_element_at(
        F.filter("_pulls", lambda entry: entry["pull_no"].isin(*pulls)), F.lit(-1)
    )


def _clear_overwritten_values(
    df: DataFrame, stored_columns: list[RawColumn], columns: list[RawColumn]
) -> DataFrame:
    """Clear stored values when a late-arriving record shows that a newer pull overwrote them with null."""
    return df.withColumns(
        {
            old.name: F.when(
                _latest_record_in_pulls(new.pulls)["pull_no"].isin(old.pulls),
                named(old.name),
            )
            for old, new in zip(stored_columns, columns, strict=False)
            if old.pulls != new.pulls
        }
    )


def _merge_candidates(candidates: DataFrame, columns: list[RawColumn]) -> DataFrame:
    """Merge into one row per key. Columns present in the same pulls take their values from the same candidate."""
    columns_by_pulls = defaultdict(list)
    for column in columns:
        columns_by_pulls[tuple(column.pulls)].append(column.name)

    def build_precedence_key(entry: Column) -> Column:
        tiebreakers = [F.bitwise_not(entry[name]) for name in ("response_id", "place")]
        return F.when(entry.isNotNull(), F.struct(entry["pull_no"], *tiebreakers))

    latest_values = {
        pulls: F.max_by(
            F.struct(*map(named, names)),
            evaluate_once(_latest_record_in_pulls(pulls), build_precedence_key),
        )
        for pulls, names in columns_by_pulls.items()
    }
    # Each id has at most one candidate per pull, plus one from the stored table.
    history = first_of_each(
        F.sort_array(F.flatten(F.collect_list("_pulls"))),
        lambda entry: entry["pull_no"],
    )
    values = [
        latest_values[tuple(column.pulls)][column.name].alias(column.name)
        for column in columns
    ]
    merged_df = (
        candidates.repartitionByRange(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(*values, history.alias("_pulls"))
    )
    return merged_df.select(
        "id", *[named(column.name) for column in columns], "_id_origin", "_pulls"
    )
