"""Run declarative data quality checks and report their results."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.operators.reshape import unnest
from lorehouse.quality.rules import RULE_TYPES, GroupRule, RowRule, Rule, TableLookup
from lorehouse.session import run_concurrently
from lorehouse.sources.files import HadoopDirectory

log = logging.getLogger(__name__)

SEVERITIES = ("warn", "error")


@dataclass(frozen=True)
class Check:
    """A rule applied to the rows of `table` that match the `where` filter.

    An error-severity check is downgraded to a warning if it has at most `tolerated` failures.
    """

    name: str
    table: str
    rule: Rule
    severity: str = "error"
    where: str = "true"
    tags: Sequence[str] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Check:
        """Build a check from its JSON config, where `rule` contains a `type` and that rule type's fields."""
        rule_options = dict(config["rule"])
        return cls(
            **{**config, "rule": RULE_TYPES[rule_options.pop("type")](**rule_options)}
        )

    def failures(self, tables: TableLookup) -> DataFrame:
        """Return the failing rows for inspection."""
        return self.rule.failures(tables(self.table).filter(self.where), tables)

    def tables(self) -> list[str]:
        """Return the names of all tables the check reads."""
        return [self.table, *self.rule.other_tables()]

    def result(self, failure_count: int) -> CheckResult:
        """Build this check's result for the given failure count."""
        return CheckResult.of(self.name, self.severity, failure_count, self.tolerated)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. If it could not run, `status` is "error", `failures` is None and `reason` is set."""

    check_name: str
    severity: str
    failures: int | None
    status: str
    reason: str | None = None

    @classmethod
    def of(
        cls, name: str, severity: str, failure_count: int, failure_threshold: int = 0
    ) -> CheckResult:
        """Build a result with status "pass" for no failures, "warn" up to the threshold, and `severity` above it."""
        if failure_count == 0:
            return cls(name, severity, failure_count, "pass")
        return cls(
            name,
            severity,
            failure_count,
            severity if failure_count > failure_threshold else "warn",
        )


class ChecksFailed(Exception):
    """Raised when at least one check has status "error"."""


def select_checks(
    checks: Iterable[Check],
    kinds: Sequence[str] = (),
    tags: Sequence[str] = (),
    tables: Sequence[str] = (),
) -> list[Check]:
    """Return the checks that match all non-empty filters."""
    return [
        check
        for check in checks
        if (not kinds or check.rule.kind in kinds)
        and (not tags or set(tags) & set(check.tags))
        and (not tables or check.table in tables)
    ]


def run_checks(
    spark: SparkSession, checks: Sequence[Check], tables: TableLookup
) -> list[CheckResult]:
    """Run all checks, even if some fail or raise. Row-level rules on the same table are batched into one scan."""
    if duplicate_names := [
        name
        for name, count in Counter(check.name for check in checks).items()
        if count > 1
    ]:
        raise ValueError(f"check names must differ: {duplicate_names}")
    batches = defaultdict(list)
    for check in checks:
        batches[
            check.table, None if isinstance(check.rule, RowRule) else check.name
        ].append(check)
    batch_results = run_concurrently(
        spark, lambda batch: _run_batch(batch, tables), batches.values()
    )
    results_by_name = {
        result.check_name: result for batch in batch_results for result in batch
    }
    return report([results_by_name[check.name] for check in checks])


def report(results: list[CheckResult]) -> list[CheckResult]:
    """Log a warning for each check that did not pass, and return the results unchanged."""
    for result in results:
        if result.status != "pass":
            log.warning(
                "%s: %s (%s)",
                result.check_name,
                result.status,
                result.reason or f"{result.failures} failures",
            )
    return results


def _run_batch(batch: list[Check], tables: TableLookup) -> list[CheckResult]:
    first_check = batch[0]
    try:
        if len(batch) == 1:
            counts_df = first_check.failures(tables).agg(first_check.rule.score())
        else:
            counts_df = tables(first_check.table).agg(
                *[F.count_if(F.expr(c.where) & c.rule.broken()) for c in batch]
            )
        return [
            check.result(count)
            for check, count in zip(batch, counts_df.first(), strict=True)
        ]
    except Exception as error:
        if len(batch) > 1:
            return [result for check in batch for result in _run_batch([check], tables)]
        return [
            CheckResult(
                first_check.name,
                first_check.severity,
                None,
                "error",
                str(error).partition("\n")[0],
            )
        ]


def raise_on_error(results: Iterable[CheckResult]) -> None:
    """Raise `ChecksFailed` if any result has status "error". Warnings are ignored."""
    if failed_checks := [
        result.check_name for result in results if result.status == "error"
    ]:
        raise ChecksFailed(f"failed checks: {', '.join(failed_checks)}")


def write_summary(
    spark: SparkSession, results: Sequence[CheckResult], summary_dir: str
) -> str:
    """Write the results to a timestamped JSON file for monitoring, and return its path."""
    now = datetime.now(UTC)
    status_counts = Counter(result.status for result in results)
    summary = {
        "finished_at": now.isoformat(),
        "status": next(
            (status for status in reversed(SEVERITIES) if status_counts[status]), "pass"
        ),
        "totals": status_counts,
        "checks": list(map(asdict, results)),
    }
    directory = HadoopDirectory(spark, summary_dir)
    filename = f"summary-{now:%Y%m%dT%H%M%S%f}.json"
    directory.create_json(filename, summary)
    return directory.path_of(filename)


def find_failing_rows(
    df: DataFrame,
    rules: Mapping[str, RowRule],
    key_column: str,
    shown: Mapping[str, Column],
) -> DataFrame:
    """Return one row per failing (rule, row) pair, using a single scan.

    `failing_value` is the rule's column cast to string. `shown` maps column names to expressions to report instead.
    """

    def build_failure_struct(name: str, rule: RowRule) -> Column:
        value = shown.get(
            rule.column, F.col(rule.column) if rule.column else F.lit(None)
        )
        return F.when(
            rule.broken(),
            F.struct(F.lit(name).alias("name"), value.cast("string").alias("value")),
        )

    failures_df = unnest(
        df,
        F.array(*[build_failure_struct(name, rule) for name, rule in rules.items()]),
        "_finding",
        key_column,
    )
    return failures_df.select(
        F.col("_finding.name").alias("check_name"),
        key_column,
        F.col("_finding.value").alias("failing_value"),
    )


def find_failing_groups(
    df: DataFrame, rules: Mapping[str, GroupRule], group_by: Sequence[str]
) -> DataFrame:
    """Return one row per failing (rule, group) pair, using a single aggregation."""

    def build_failure_struct(name: str, rule: GroupRule) -> Column:
        observed = rule.observed()
        failure_struct = F.struct(
            F.lit(name).alias("name"), observed.cast("double").alias("value")
        )
        return F.when(rule.broken(observed), failure_struct)

    aggregated_df = df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"),
        F.array(
            *[build_failure_struct(name, rule) for name, rule in rules.items()]
        ).alias("_all"),
    )
    return unnest(aggregated_df, "_all", "_finding", *group_by, "row_count").select(
        F.col("_finding.name").alias("check_name"),
        *group_by,
        "row_count",
        F.col("_finding.value").alias("observed"),
    )
