"""Run all lineage rules and summarize the findings by package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.lineage import code, conventions, dependencies
from lorehouse.lineage.audit import Exemption, node_rules, drop_exempt_findings
from lorehouse.lineage.graph import store_graph
from lorehouse.lineage.settings import Thresholds
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import explode_rule_matches, union_by_name
from lorehouse.quality.findings import find_duplicates
from lorehouse.sources.store import TableStore


def all_findings(
    nodes: DataFrame,
    store: TableStore,
    exemptions: Sequence[Exemption] = (),
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Save and return one row per rule and violating node. Edge violations are attributed to the child node."""
    thresholds = thresholds or Thresholds()
    nodes_with_counts = store_graph(nodes, store)
    edges = store.read("edges")
    conditions = {
        rule: is_violation for rule, (is_violation, _) in node_rules(thresholds).items()
    }
    sources_df = conventions.source_locations(nodes)
    duplicates_df = join_dimension(
        sources_df,
        find_duplicates(sources_df, "source_location"),
        "source_location",
        how="left_semi",
    )

    def label_findings(
        rule: str, df: DataFrame, id_column: str = "unique_id"
    ) -> DataFrame:
        return df.select(
            F.lit(rule).alias("rule_name"), F.col(id_column).alias("unique_id")
        )

    rule_results = [
        explode_rule_matches(nodes_with_counts, conditions, "rule_name", "unique_id"),
        conventions.find_model_gaps(nodes),
        conventions.find_misplaced_files(nodes_with_counts, edges),
        dependencies.find_edge_violations(edges).withColumnRenamed(
            "child_id", "unique_id"
        ),
        label_findings("duplicate_source", duplicates_df),
        label_findings("hard_coded_reference", code.hard_coded_references(nodes)),
        label_findings(
            "leaf_fanout",
            dependencies.leaf_fanout(edges, thresholds.leaf_fanout),
            "parent_id",
        ),
        label_findings("rejoined_parent", dependencies.find_rejoins(edges), "child_id"),
        label_findings(
            "long_view_chain",
            dependencies.find_view_chains(
                nodes_with_counts, edges, thresholds.view_chain
            ),
            "child_id",
        ),
    ]
    findings_df = union_by_name(
        df.select("rule_name", "unique_id") for df in rule_results
    ).distinct()
    enriched_df = findings_df.join(
        nodes_with_counts.select(
            "unique_id", "resource_type", "package_name", "file_path"
        ),
        "unique_id",
    )
    return store.save("all_findings", drop_exempt_findings(enriched_df, exemptions))


def count_findings_by_package(findings: DataFrame) -> DataFrame:
    """Count the violating nodes per package and rule."""
    return findings.groupBy("package_name", "rule_name").agg(
        F.count("*").alias("node_count")
    )
