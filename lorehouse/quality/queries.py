"""Data quality jobs for the tables in `data_dir`. Summaries are written to the checkpoint directory."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.values import parse_exact_decimal, whole_number
from lorehouse.ingest.records import (
    field,
    get_latest_records,
    records,
    select_record_versions,
)
from lorehouse.operators.reshape import union_tables, unnest
from lorehouse.plans.build import build
from lorehouse.plans.catalog import MODELS
from lorehouse.plans.model import Frames
from lorehouse.plans.staging import (
    deduplicate_packs,
    stg_cards,
    stg_films,
    stg_packs,
    stg_people,
)
from lorehouse.quality import findings, rules, suite
from lorehouse.quality.runner import (
    CheckResult,
    find_failing_groups,
    find_failing_rows,
    report,
    write_summary,
)
from lorehouse.sources.scratch import (
    materialize,
    materialize_measured,
    new_scratch_path,
)
from lorehouse.sources.store import create_scratch_store
from lorehouse.sources.tables import create_inline_table, read_table


def _union_failures(**failures: DataFrame) -> DataFrame:
    return union_tables(failures, source_column="check_name")


def _results_to_df(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    rows = [
        (result.check_name, result.severity, result.failures, result.status)
        for result in results
    ]
    return create_inline_table(
        spark,
        rows,
        "check_name string, severity string, failures bigint, status string",
    )


def _load_typed_cards(
    spark: SparkSession, data_dir: str, *int_columns: str
) -> DataFrame:
    """Load all raw cards, even those without a code. Parse `int_columns`, keeping the original strings as `raw_*`."""
    typed_columns = {name: whole_number(name) for name in int_columns} | {
        f"raw_{name}": F.col(name) for name in int_columns
    }
    return read_table(spark, data_dir, "raw_cards").withColumns(typed_columns)


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging checks and return one result row per check."""
    return _results_to_df(
        spark,
        suite.run_suite(Frames(spark, data_dir), new_scratch_path(spark, "quality")),
    )


def run_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source IDs, names and codes, and return one result row per check."""
    results = suite.run_suite(
        Frames(spark, data_dir), new_scratch_path(spark, "quality"), suite.SOURCE_CHECKS
    )
    return _results_to_df(spark, results)


def run_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts that have checks, validate their consistency, and return one result row per check."""
    store = create_scratch_store(spark, "warehouse")
    required_models = [
        MODELS[name]
        for check in suite.MART_CHECKS
        for name in check.tables()
        if name in MODELS
    ]
    build(spark, data_dir, store.folder.path, required_models)
    results = suite.run_suite(
        Frames(spark, data_dir, store),
        new_scratch_path(spark, "quality"),
        suite.MART_CHECKS,
    )
    return _results_to_df(spark, results)


def run_operational_checks(
    spark: SparkSession, data_dir: str, as_of: date = date(2035, 6, 30)
) -> DataFrame:
    """Run the custom operational checks on people and films, and return the failures."""
    failures_df, _ = suite.run_operational(
        spark, data_dir, new_scratch_path(spark, "quality"), as_of
    )
    return failures_df


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate card codes, response IDs and (pack_code, pack_position) pairs."""
    cards = read_table(spark, data_dir, "raw_cards")

    def find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
        first_key, second_key = [*map(F.col, key_columns), F.lit(None)][:2]
        key_values = [
            first_key.cast("string").alias("value_1"),
            second_key.cast("string").alias("value_2"),
        ]
        return findings.find_duplicates(df, *key_columns).select(
            *key_values, "occurrences"
        )

    return _union_failures(
        card_code=find_duplicate_keys(cards, "code"),
        response_id=find_duplicate_keys(
            read_table(spark, data_dir, "api_responses"), "response_id"
        ),
        pack_slot=find_duplicate_keys(cards, "pack_code", "pack_position"),
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that violate a row-level rule on title, side, type or agenda points."""
    card_rules = {
        "not_null": rules.NotNull("title"),
        "not_empty": rules.NotEmpty("title"),
        "accepted_values": rules.AcceptedValues("side_code", ["corp", "runner"]),
        "not_accepted_values": rules.ForbiddenValues("type_code", ["token"]),
        "accepted_range": rules.InRange("agenda_points", 0, 3),
        "expression": rules.Holds(
            "agenda_points <= advancement_cost", column="agenda_points"
        ),
    }
    cards = _load_typed_cards(
        spark, data_dir, "agenda_points", "advancement_cost"
    ).withColumnRenamed("id", "card_id")
    return find_failing_rows(
        cards,
        card_rules,
        "card_id",
        shown={"agenda_points": F.col("raw_agenda_points")},
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching homeworld, cast member or released pack."""
    resolver = Frames(spark, data_dir)

    def find_orphan_keys(
        child_df: DataFrame,
        id_column: str,
        foreign_key: str,
        parent_df: DataFrame,
        parent_key: str,
    ) -> DataFrame:
        orphans_df = findings.find_orphans(child_df, foreign_key, parent_df, parent_key)
        return orphans_df.select(
            F.col(id_column).alias("row_id"),
            F.col(foreign_key).cast("string").alias("missing_value"),
        )

    film_characters = unnest(
        resolver[stg_films], "character_ids", "people_id", "film_id"
    )
    released_packs = resolver["raw_packs"].filter(F.isnotnull("date_release"))
    return _union_failures(
        homeworld=find_orphan_keys(
            resolver[stg_people],
            "people_id",
            "homeworld_id",
            resolver["raw_planets"],
            "id",
        ),
        film_character=find_orphan_keys(
            film_characters, "film_id", "people_id", resolver["raw_people"], "id"
        ),
        released_pack=find_orphan_keys(
            resolver[stg_cards], "card_id", "pack_code", released_packs, "code"
        ),
    )


def check_group_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packs with all-null agenda points, a constant memory cost, or too many null costs."""
    pack_rules = {
        "at_least_one": rules.AtLeastOne("agenda_points"),
        "not_constant": rules.NotConstant("memory_cost"),
        "not_null_proportion": rules.FilledShare("cost", at_least=0.7),
    }
    cards = _load_typed_cards(
        spark, data_dir, *[rule.column for rule in pack_rules.values()]
    )
    return find_failing_groups(cards, pack_rules, ["pack_code"])


def check_row_counts(
    spark: SparkSession, data_dir: str, pull_a: int = 5, pull_b: int = 6
) -> DataFrame:
    """Compare response counts per URL between two pulls, and report the scores of both row count checks."""
    responses = read_table(spark, data_dir, "api_responses")
    df_a, df_b = (
        responses.filter(F.col("pull_no") == pull_no) for pull_no in (pull_a, pull_b)
    )
    comparison_df, scores = materialize_measured(
        findings.compare_row_counts(df_a, df_b, ["url"]),
        **{
            rule.kind: rule.score()
            for rule in (rules.EqualRowCount("b"), rules.FewerRowsThan("b"))
        },
    )
    results = [CheckResult.of(name, "warn", score) for name, score in scores.items()]
    write_summary(spark, report(results), new_scratch_path(spark, "quality"))
    return comparison_df


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planets that differ between the raw table and the latest ingested records."""
    compare_columns = ["name", "climate", "population", "surface_water"]
    typed_columns = {
        "population": whole_number("population"),
        "surface_water": F.round(parse_exact_decimal("surface_water")).cast("bigint"),
    }
    versions_df = select_record_versions(
        records(read_table(spark, data_dir, "api_responses"), "saga", "planets"),
        *map(field, compare_columns),
    )
    dfs = [
        df.withColumns(typed_columns)
        for df in (
            read_table(spark, data_dir, "raw_planets"),
            get_latest_records(versions_df, "id"),
        )
    ]
    return findings.diff_tables(*dfs, columns=["id", *compare_columns])


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps between the card position ranges of consecutive packs in a cycle."""
    position = whole_number("pack_position")
    pack_bounds = (
        read_table(spark, data_dir, "raw_cards")
        .groupBy("pack_code")
        .agg(
            F.min(position).alias("lower_bound"),
            (F.max(position) + 1).alias("upper_bound"),
        )
    )
    pack_cycles = deduplicate_packs(Frames(spark, data_dir)[stg_packs]).select(
        "pack_code", "cycle_code"
    )
    ranges_df = materialize(pack_cycles.join(pack_bounds, "pack_code").dropna())
    return findings.find_range_conflicts(
        ranges_df,
        "lower_bound",
        "upper_bound",
        by=["cycle_code"],
        gaps="not_allowed",
        row_key=["pack_code"],
    )


def check_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in people IDs and in each pack's card positions."""
    columns = ["row_id", "group_value", "current_value"]
    people = read_table(spark, data_dir, "raw_people").select(
        "id", F.lit(None).cast("string"), "id"
    )
    cards = read_table(spark, data_dir, "raw_cards").select(
        "id", "pack_code", whole_number("pack_position")
    )

    def find_breaks(df: DataFrame, *partition_by: str) -> DataFrame:
        return findings.find_sequence_breaks(
            df.toDF(*columns), "current_value", partition_by, row_key=["row_id"]
        )

    return _union_failures(
        people_id=find_breaks(people), pack_position=find_breaks(cards, "group_value")
    )


def check_recency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Find URLs whose last successful fetch was more than ten days before `as_of`."""
    successful_responses = read_table(spark, data_dir, "api_responses").filter(
        F.col("http_status") == 200
    )
    return findings.find_stale_groups(
        successful_responses, "fetched_at", as_of, 10, "day", by=["url"]
    )
