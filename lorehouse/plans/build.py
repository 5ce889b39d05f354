"""Materialize models as tables in dependency order."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.ingest.raw_views import has_source
from lorehouse.operators.reshape import union_by_name
from lorehouse.plans.catalog import MARTS, get_models
from lorehouse.plans.model import LOADED_AT, Frames, Model, resolve_dependencies
from lorehouse.plans.staging import STAGING_VIEWS
from lorehouse.quality.runner import Check, raise_on_error, run_checks
from lorehouse.session import CONCURRENT_JOBS
from lorehouse.sources.store import Snapshot, TableStore, VersionedOutput
from lorehouse.sources.tables import create_inline_table

log = logging.getLogger(__name__)

# Directory alongside the tables where each run records its plan and results.
RUN_LOG = "_runs"

# Run numbers start at 1, so this `keep_from` value keeps every existing table.
KEEP_ALL = 0


@dataclass(frozen=True)
class ModelResult:
    """The result of one model in a run: built, kept, failed, or skipped due to an upstream failure."""

    model: str
    status: str
    row_count: int | None = None
    seconds: float = 0.0
    reason: str | None = None

    @property
    def usable(self) -> bool:
        """Whether downstream models can read this model's table."""
        return self.status in ("built", "kept")


class BuildFailed(Exception):
    """Raised at the end of a run if any model failed or was skipped."""

    def __init__(self, outcomes: list[ModelResult]):
        super().__init__(
            "; ".join(
                f"{o.model}: {o.reason}" for o in outcomes if o.status == "failed"
            )
        )
        self.outcomes = outcomes


def validate_and_publish(
    store: TableStore, name: str, rows: DataFrame, checks: Sequence[Check], **notes: Any
) -> Snapshot:
    """Write a draft, run data quality checks, and replace the table only if they pass (write-audit-publish)."""
    draft = store.draft(name, rows)
    results = run_checks(
        store.spark, checks, lambda table: store.read(draft if table == name else table)
    )
    raise_on_error(results)
    return store.publish(draft, checks=list(map(asdict, results)), **notes)


def publish_model(
    store: TableStore, model: Model, rows: DataFrame, **notes: Any
) -> Snapshot:
    """Add a load timestamp to a model's rows and publish them if they pass its checks."""
    timestamped_df = rows.withColumn(LOADED_AT, F.lit(datetime.now(UTC)))
    return validate_and_publish(
        store, model.name, timestamped_df, model.checks, **notes
    )


def build(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    models: Iterable[Model] = MARTS,
) -> list[ModelResult]:
    """Build the models and their dependencies, replacing existing tables.

    A failed model only blocks its downstream models; `BuildFailed` is raised after all others finish.
    """
    return _run_build(
        TableStore(spark, warehouse_dir), str(raw_dir), models, keep_from=None
    )


def build_missing(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    models: Iterable[Model] = MARTS,
) -> list[ModelResult]:
    """Like `build`, but keep every existing table regardless of age."""
    return _run_build(
        TableStore(spark, warehouse_dir), str(raw_dir), models, keep_from=KEEP_ALL
    )


def resume(spark: SparkSession, warehouse_dir: str) -> list[ModelResult]:
    """Resume the warehouse's latest `build`, keeping the tables it completed and rebuilding older ones.

    `build_missing` runs are ignored because they can be resumed by simply rerunning them.
    """
    store = TableStore(spark, warehouse_dir)
    runs = VersionedOutput(store.folder, RUN_LOG).manifests()
    last_build = next((run for run in runs if run["keep_from"] != KEEP_ALL), None)
    if last_build is None:
        raise LookupError(f"no build was started in {warehouse_dir}")
    return _run_build(
        store,
        last_build["raw_dir"],
        get_models(last_build["models"]),
        last_build["keep_from"],
    )


def rebuild(
    store: TableStore, raw_dir: str, models: Sequence[Model]
) -> list[ModelResult]:
    """Rebuild the given models, reusing their upstream tables if they exist."""
    return _run_build(
        store,
        raw_dir,
        models,
        keep_from=None,
        spared={*resolve_dependencies(models)} - {*models},
    )


def get_last_run_number(store: TableStore) -> int:
    """Return the warehouse's latest run number, or 0 if there have been no runs."""
    return int(VersionedOutput(store.folder, RUN_LOG).unused()[1:]) - 1


def _run_build(
    store: TableStore,
    raw_dir: str,
    targets: Iterable[Model],
    keep_from: int | None,
    spared: Collection[Model] = (),
) -> list[ModelResult]:
    """Execute a numbered run, reusing tables that are in `spared` or were built in run `keep_from` or later."""
    models = resolve_dependencies(targets)
    run_log = VersionedOutput(store.folder, RUN_LOG)
    run_version = run_log.unused()
    run_number = int(run_version[1:])
    keep_from = run_number if keep_from is None else keep_from
    run_log.finish(
        run_version,
        {
            "raw_dir": raw_dir,
            "models": [model.name for model in models],
            "keep_from": keep_from,
        },
    )

    resolver = Frames(store.spark, raw_dir, store)
    results_by_model: dict[Model, ModelResult] = {}

    def build_model(model: Model) -> ModelResult:
        existing = store.current(model.name)
        if existing and (model in spared or existing.notes.get("run", 0) >= keep_from):
            return ModelResult(model.name, "kept", existing.row_count)
        if unusable_inputs := [
            source.name
            for source in model.stored_inputs()
            if not results_by_model[source].usable
        ]:
            return ModelResult(
                model.name, "skipped", reason=f"needs {', '.join(unusable_inputs)}"
            )
        start_time = time.monotonic()
        try:
            snapshot = publish_model(
                store, model, resolver.compute(model), run=run_number
            )
        except Exception as error:
            log.error("model %s failed: %s", model.name, error)
            return ModelResult(
                model.name, "failed", reason=str(error).partition("\n")[0]
            )
        return ModelResult(
            model.name,
            "built",
            snapshot.row_count,
            round(time.monotonic() - start_time, 3),
        )

    sorter = TopologicalSorter({model: model.stored_inputs() for model in models})
    sorter.prepare()
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        future_to_model = {}
        while sorter.is_active():
            for model in sorter.get_ready():
                future_to_model[
                    pool.submit(
                        inheritable_thread_target(store.spark)(build_model), model
                    )
                ] = model
            for future in wait(future_to_model, return_when=FIRST_COMPLETED).done:
                model = future_to_model.pop(future)
                results_by_model[model] = future.result()
                sorter.done(model)

    results = [results_by_model[model] for model in models]
    store.folder.create_json(
        f"{RUN_LOG}/{run_version}/outcomes.json", list(map(asdict, results))
    )
    if not all(result.usable for result in results):
        raise BuildFailed(results)
    return results


def list_tables(
    store: TableStore, table_names: Iterable[str] | None = None
) -> DataFrame:
    """List stored tables (all by default) with their kind and a row count computed from their data files."""
    table_names = store.tables() if table_names is None else list(table_names)
    index_df = create_inline_table(
        store.spark, enumerate(table_names), "table_no int, table_name string"
    )
    table_dfs = [
        store.read(name).select(F.lit(i).alias("table_no"))
        for i, name in enumerate(table_names)
    ]
    # The `index_df` rows keep empty tables in the result and are excluded from the count.
    counts_df = (
        union_by_name([index_df, *table_dfs])
        .groupBy("table_no")
        .agg(F.count_if(F.isnull("table_name")).alias("row_count"))
        .join(index_df, "table_no")
    )
    return counts_df.select(
        "table_name",
        F.substring_index("table_name", "_", 1).alias("table_kind"),
        "row_count",
    )


def register_views(spark: SparkSession, raw_dir: str, warehouse_dir: str) -> None:
    """Register temp views for all stored tables and for each staging view whose raw tables exist."""
    store = TableStore(spark, warehouse_dir)
    resolver = Frames(spark, raw_dir)
    for model in STAGING_VIEWS:
        if all(has_source(spark, raw_dir, name) for name in model.raw_inputs()):
            resolver[model].createOrReplaceTempView(model.name)
    for name in store.tables():
        store.read(name).createOrReplaceTempView(f"`{name}`")
