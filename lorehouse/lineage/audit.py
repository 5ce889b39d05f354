"""Audit nodes against modelling, documentation and freshness rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.values import is_true
from lorehouse.lineage.graph import has_resource_type, store_graph
from lorehouse.lineage.settings import Thresholds
from lorehouse.operators.reshape import union_by_name
from lorehouse.quality.runner import CheckResult, report, write_summary
from lorehouse.session import run_concurrently
from lorehouse.sources.files import read_settings
from lorehouse.sources.store import Snapshot, TableStore


@dataclass(frozen=True)
class Exemption:
    """Suppresses findings of `rule` whose `column` matches the SQL LIKE `pattern`."""

    rule: str
    column: str
    pattern: str
    comment: str = ""


def read_exemptions(spark: SparkSession, path: str | None = None) -> list[Exemption]:
    """Read exemptions (rule, column, pattern) from a CSV file, by default the one next to this module."""
    return [
        Exemption(**row) for row in read_settings(spark, path, "lineage/exceptions.csv")
    ]


def drop_exempt_findings(
    findings: DataFrame, exemptions: Sequence[Exemption]
) -> DataFrame:
    """Drop findings that match an exemption. Requires a `rule_name` column."""
    for exemption in exemptions:
        is_exempt = (F.col("rule_name") == exemption.rule) & F.col(
            exemption.column
        ).like(exemption.pattern)
        findings = findings.filter(~is_true(is_exempt))
    return findings


def node_rules(thresholds: Thresholds) -> dict[str, tuple[Column, Column | None]]:
    """Map each rule name to its violation condition and the neighbour count to report, if any."""
    parent_count = F.col("parent_count")
    source_parents = F.col("source_parents")
    model_children = F.col("model_children")
    return {
        "root_model": (has_resource_type("model") & (parent_count == 0), None),
        "unused_source": (
            has_resource_type("source") & (F.col("child_count") == 0),
            None,
        ),
        "source_fanout": (
            has_resource_type("source") & (model_children >= thresholds.source_fanout),
            model_children,
        ),
        "multiple_sources_joined": (
            source_parents >= thresholds.multiple_sources_joined,
            source_parents,
        ),
        "too_many_joins": (
            has_resource_type("model") & (parent_count >= thresholds.too_many_joins),
            parent_count,
        ),
        "direct_join_to_source": (
            has_resource_type("model")
            & (source_parents > 0)
            & (F.col("model_parents") > 0),
            None,
        ),
        "undocumented": (
            has_resource_type("model", "source") & ~F.col("is_described"),
            None,
        ),
        "source_without_freshness": (
            has_resource_type("source") & ~is_true("has_freshness"),
            None,
        ),
    }


def run_audit(
    nodes: DataFrame,
    store: TableStore,
    exemptions: Sequence[Exemption] = (),
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Save the graph and each rule's findings, warn for every violated rule, and return all findings."""
    rules = node_rules(thresholds or Thresholds())
    nodes_with_counts = store_graph(nodes, store)

    def write_findings(rule: str) -> Snapshot:
        is_violation, neighbour_count = rules[rule]
        findings_df = nodes_with_counts.filter(is_violation).withColumn(
            "rule_name", F.lit(rule)
        )
        non_exempt_df = drop_exempt_findings(
            findings_df,
            [exemption for exemption in exemptions if exemption.rule == rule],
        )
        count_column = F.lit(neighbour_count).cast("bigint").alias("neighbour_count")
        return store.write(
            f"findings_{rule}",
            non_exempt_df.select("rule_name", "unique_id", count_column),
        )

    snapshots = dict(
        zip(rules, run_concurrently(store.spark, write_findings, rules), strict=True)
    )
    results = [
        CheckResult.of(rule, "warn", snapshot.row_count)
        for rule, snapshot in snapshots.items()
    ]
    write_summary(store.spark, report(results), store.folder.path_of("_summaries"))
    return union_by_name(map(store.read, snapshots.values()))
