"""The command line: `python -m lorehouse <job> ...`. A job that fails or finds an error exits with 1."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lorehouse.ingest import export, inspection, loader
from lorehouse.ingest.deliveries import TooManyFields
from lorehouse.ingest.landing import LAYOUTS, read_landing, stream_landing
from lorehouse.ingest.raw_views import read_source
from lorehouse.lineage import audit, scorecard
from lorehouse.lineage.graph import read_nodes
from lorehouse.lineage.settings import Layers, Thresholds
from lorehouse.operators.constants import collect_bounded
from lorehouse.plans import build, refresh
from lorehouse.plans.catalog import MARTS, MODELS, TRAIT_MODELS, get_models
from lorehouse.plans.model import Frames
from lorehouse.quality import suite
from lorehouse.quality.runner import Check, ChecksFailed, raise_on_error, select_checks
from lorehouse.reports import extracts
from lorehouse.session import get_session
from lorehouse.sources.files import read_text
from lorehouse.sources.store import TableStore
from lorehouse.streaming import jobs

log = logging.getLogger(__name__)

FOLDERS = {
    "landing": "folder of landed API responses",
    "raw": "folder of raw tables: the loader's, or one <name>.parquet each",
    "tables": "folder with one <name>.parquet per input table",
    "warehouse": "folder of stored models",
    "output": "folder to write to",
}
STREAMS = {
    job.name: job
    for job in (
        jobs.RawLoad,
        jobs.PeopleUpsert,
        jobs.LandingMonitor,
        jobs.CharacterChecks,
    )
}
QUERY_PACKAGES = (
    "ingest",
    "plans",
    "reports",
    "quality",
    "operators",
    "lineage",
    "profiling",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's `queries` module, which take a session and a folder of tables."""
    modules = [
        importlib.import_module(f"lorehouse.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _print_results(results: Iterable) -> None:
    for result in results:
        print(json.dumps(asdict(result)))


def _print_counts(rows: DataFrame, *labels: str) -> None:
    for row in sorted(collect_bounded(rows.groupBy(*labels).count())):
        print(json.dumps(row.asDict()))


def run_triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort landed responses into accepted and quarantined ones."""
    sorted_out = inspection.triage(
        read_landing(spark, args.landing, args.layout), TableStore(spark, args.output)
    )
    _print_counts(sorted_out, "verdict", "outcome")


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert landed responses into the raw tables."""
    results = loader.load_landing(spark, args.landing, args.raw, args.layout)
    _print_results(results)
    if refusals := [result.refusal for result in results if result.refusal]:
        raise TooManyFields("; ".join(refusals))


def run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one source's landed records as CSV."""
    print(
        export.export_source(
            read_landing(spark, args.landing, args.layout), args.source, args.output
        )
    )


def run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all models, or the chosen ones with what they depend on."""
    start = build.build_missing if args.only_missing else build.build
    models = get_models(args.model) or MARTS + TRAIT_MODELS
    if args.adopt_raw:
        needed = {name for model in models for name in model.raw_inputs()}
        refresh.import_raw_tables(TableStore(spark, args.warehouse), args.raw, needed)
    _print_results(
        start(
            spark,
            args.warehouse if args.adopt_raw else args.raw,
            args.warehouse,
            models,
        )
    )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert landed responses into a warehouse's own raw tables, and rebuild only the models behind them."""
    changes = refresh.refresh(
        read_landing(spark, args.landing, args.layout),
        TableStore(spark, args.warehouse),
    )
    for row in sorted(collect_bounded(changes)):
        print(json.dumps(row.asDict()))


def run_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe every model, with its key, its inputs and the rows that the warehouse holds for it."""
    store = TableStore(spark, args.warehouse)
    for model in MODELS.values():
        snapshot = store.current(model.name)
        print(
            json.dumps(
                model.description() | {"row_count": snapshot and snapshot.row_count}
            )
        )


def run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the warehouse's last build."""
    _print_results(build.resume(spark, args.warehouse))


def run_test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run declared checks and write their JSON summary."""
    store = TableStore(spark, args.warehouse) if args.warehouse else None
    if args.checks:
        checks = [
            Check.from_dict(declared)
            for declared in json.loads(read_text(spark, args.checks))
        ]
    else:
        checks = [
            *suite.STAGING_CHECKS,
            *suite.SOURCE_CHECKS,
            *suite.get_checks_for_models(store.tables() if store else []),
        ]
    chosen = select_checks(checks, args.type, args.tag, args.table)
    results = suite.run_suite(Frames(spark, args.raw, store), args.output, chosen)
    _print_results(results)
    raise_on_error(results)


def run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the scheduled checks on character quality and film freshness."""
    _, results = suite.run_operational(spark, args.raw, args.output, args.as_of)
    _print_results(results)
    raise_on_error(results)


def run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboards' extracts."""
    print(
        "\n".join(
            extracts.refresh_extracts(
                spark, args.raw, args.warehouse, args.output, args.extract
            ).tables()
        )
    )


def run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the model graph in the raw folder's lineage_nodes table."""
    settings = json.loads(read_text(spark, args.settings)) if args.settings else {}
    nodes = read_nodes(spark, args.raw, Layers(**settings.get("layers", {})))
    thresholds = Thresholds(**settings.get("thresholds", {}))
    exemptions = audit.read_exemptions(spark, args.exceptions)
    apply_rules = scorecard.all_findings if args.all_rules else audit.run_audit
    found = apply_rules(nodes, TableStore(spark, args.output), exemptions, thresholds)
    _print_counts(found, "rule_name")


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the files that have landed since the last run, or keep following the folder."""
    inputs = (
        [read_source(spark, args.raw, "raw_planets")]
        if args.job == jobs.CharacterChecks.name
        else []
    )
    job = STREAMS[args.job](TableStore(spark, args.output), *inputs)
    stream = stream_landing(spark, args.landing, args.files_per_batch, args.layout)
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one named query and store its result as a table of that name."""
    queries = discover_queries()
    if args.name not in queries:
        raise LookupError(
            f"unknown query {args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    stored = TableStore(spark, args.output).write(
        args.name, queries[args.name](spark, args.tables)
    )
    print(json.dumps({"table": stored.table, "row_count": stored.row_count}))


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the result of a query over the staging views and stored tables."""
    build.register_views(spark, args.raw, args.warehouse)
    spark.sql(args.query).show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The arguments of every job."""
    root = argparse.ArgumentParser(prog="lorehouse", description=__doc__)
    root.add_argument(
        "--master", help="Spark master; by default the one that spark-submit sets"
    )
    commands = root.add_subparsers(required=True, metavar="job")

    def command(run, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.removeprefix("run_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(folder, help=FOLDERS[folder])
        if "landing" in folders:
            options.add_argument(
                "--layout",
                choices=LAYOUTS,
                default="parquet",
                help="format of the landed files",
            )
        return options

    def repeatable(options: argparse.ArgumentParser, flag: str, purpose: str) -> None:
        options.add_argument(
            flag, action="append", default=[], help=f"{purpose}; can be repeated"
        )

    command(run_triage, "landing", "output")
    command(run_load, "landing", "raw")
    command(run_export, "landing", "output").add_argument("--source", default="cards")

    options = command(run_build, "raw", "warehouse")
    repeatable(options, "--model", "a model to build")
    options.add_argument(
        "--only-missing", action="store_true", help="keep the tables that exist"
    )
    options.add_argument(
        "--adopt-raw",
        action="store_true",
        help="keep copies of the raw tables, for refresh",
    )
    command(run_refresh, "landing", "warehouse")
    command(run_resume, "warehouse")
    command(run_models, "warehouse")

    options = command(run_test, "raw", "output")
    options.add_argument(
        "--warehouse", help="also test the keys of the models stored here"
    )
    options.add_argument(
        "--checks",
        help="JSON file with a list of checks to run instead of the built-in ones",
    )
    for name in ("type", "tag", "table"):
        repeatable(options, f"--{name}", f"run only checks of this {name}")

    options = command(run_monitor, "raw", "output")
    options.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    repeatable(
        command(run_reports, "raw", "warehouse", "output"),
        "--extract",
        "an extract to refresh",
    )

    options = command(run_audit, "raw", "output")
    options.add_argument("--exceptions", help="CSV file of rule, column and pattern")
    options.add_argument(
        "--all-rules",
        action="store_true",
        help="also check edges, paths, tests, folders and code",
    )
    options.add_argument(
        "--settings", help="JSON file with the team's own layers and thresholds"
    )

    options = command(run_stream, "landing", "output")
    options.add_argument("job", choices=STREAMS)
    options.add_argument("--raw", help="where character_checks finds the planets")
    options.add_argument("--files-per-batch", type=int, default=1000)
    options.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )

    command(run_query, "tables", "output").add_argument(
        "name", help="a query, such as lineage_impact"
    )

    options = command(run_sql, "raw", "warehouse")
    options.add_argument("query")
    options.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return root


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code."""
    options = build_parser()
    args = options.parse_args(arguments)
    if (
        args.run is run_stream
        and args.job == jobs.CharacterChecks.name
        and not args.raw
    ):
        options.error(f"{args.job} needs --raw")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(get_session(args.master), args)
    except (build.BuildFailed, ChecksFailed, LookupError, TooManyFields) as failure:
        log.error("%s", failure)
        return 1
    return 0
