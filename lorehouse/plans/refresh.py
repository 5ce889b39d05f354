"""Incremental refresh: after ingestion, rebuild only the models downstream of changed raw tables.

A refreshable warehouse holds its own copies of the raw tables; see `import_raw_tables`. Each raw table
records the last run before it changed, and each model records the run that built it. Staleness can
therefore be determined from the warehouse directory alone, and an interrupted refresh resumes when rerun.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.ingest.raw_views import get_latest_landed_rows, read_source
from lorehouse.operators.merge import diff_rows, upsert
from lorehouse.operators.reshape import union_by_name
from lorehouse.plans import build
from lorehouse.plans.catalog import MODELS
from lorehouse.plans.model import LOADED_AT, Model
from lorehouse.session import run_concurrently
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import KEYED_RAW_TABLES, create_inline_table

CHANGE_TYPES = ("inserted", "deleted", "updated", "unchanged")


def import_raw_tables(store: TableStore, raw_dir: str, names: Iterable[str]) -> None:
    """Copy raw tables into a warehouse so that it can be built and refreshed from its own directory."""

    def import_table(name: str) -> None:
        store.write(
            name,
            read_source(store.spark, raw_dir, name),
            changed_after_run=build.get_last_run_number(store),
        )

    run_concurrently(store.spark, import_table, names)


def refresh(responses: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the landed records into the warehouse's raw tables and rebuild the stale models.

    Returns the number of inserted, deleted, updated and unchanged keys for every stored model.
    """
    stored_tables = store.tables()
    landed_rows = get_latest_landed_rows(
        responses, [name for name in stored_tables if name in KEYED_RAW_TABLES]
    )
    run_concurrently(
        store.spark,
        lambda name: _upsert_rows(store, name, landed_rows[name]),
        landed_rows,
    )

    snapshots = {
        MODELS[name]: store.current(name) for name in stored_tables if name in MODELS
    }
    stale = [model for model in snapshots if _is_stale(store, model)]
    if stale:
        build.rebuild(store, store.folder.path, stale)

    def diff_model(model: Model) -> DataFrame:
        versions = [
            store.read(version).drop(LOADED_AT)
            for version in (snapshots[model], model.name)
        ]
        return diff_rows(*versions, model.key).select(
            F.lit(model.name).alias("table_name"), "change"
        )

    baseline = [
        (model.name, "unchanged", 0 if model in stale else state.row_count)
        for model, state in snapshots.items()
    ]
    baseline_df = create_inline_table(
        store.spark, baseline, "table_name string, change string, keys bigint"
    )
    change_counts = union_by_name([baseline_df, *map(diff_model, stale)]).fillna(
        {"keys": 1}
    )
    return (
        change_counts.groupBy("table_name")
        .pivot("change", list(CHANGE_TYPES))
        .sum("keys")
        .fillna(0)
    )


def _upsert_rows(store: TableStore, name: str, updates: DataFrame) -> None:
    """Upsert rows into a raw table by id, publishing a new version only if a row was inserted or updated."""
    staged = store.draft(name, upsert(store.read(name), updates, "id"))
    if (
        not store.read(staged)
        .filter(F.col("action").isin("inserted", "updated"))
        .isEmpty()
    ):
        store.publish(
            staged.without("action"), changed_after_run=build.get_last_run_number(store)
        )


def _is_stale(store: TableStore, model: Model) -> bool:
    last_build_run = store.current(model.name).notes.get("run", 0)
    inputs = filter(None, map(store.current, model.raw_inputs()))
    return any(
        raw.notes.get("changed_after_run", -1) >= last_build_run for raw in inputs
    )
