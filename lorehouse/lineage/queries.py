"""Lineage jobs over the `lineage_nodes` table in `data_dir`. Saved tables go to the checkpoint directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lorehouse.lineage import audit, code, conventions, dependencies, scorecard
from lorehouse.lineage.graph import (
    build_direct_edges,
    build_keyed_edges,
    read_graph,
    read_nodes,
    store_graph,
)
from lorehouse.sources.store import create_scratch_store


def audit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-exempt nodes that violate a modelling, documentation or freshness rule."""
    return audit.run_audit(
        read_nodes(spark, data_dir),
        create_scratch_store(spark, "audit"),
        audit.read_exemptions(spark),
    )


def lineage_classify_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the graph and return each node's file location, layer and neighbour counts."""
    stored_nodes = store_graph(
        read_nodes(spark, data_dir), create_scratch_store(spark, "lineage")
    )
    metadata_columns = [
        "resource_name",
        "directory_path",
        "file_name",
        "prefix_layer",
        "folder_layer",
        "layer",
    ]
    return stored_nodes.select(
        "unique_id", *metadata_columns, "parent_count", "child_count"
    )


def lineage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every path of up to nine nodes."""
    return create_scratch_store(spark, "lineage").save(
        "paths", dependencies.find_all_paths(*read_graph(spark, data_dir))
    )


def lineage_view_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models that depend on long chains of views."""
    return dependencies.find_view_chains(*read_graph(spark, data_dir))


def lineage_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's topological build level."""
    return dependencies.compute_build_order(*read_graph(spark, data_dir))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downstream impact of each source and model."""
    return dependencies.compute_downstream_impact(read_nodes(spark, data_dir))


def lineage_exposure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source tables upstream of each exposure and metric."""
    return dependencies.find_consumer_sources(*read_graph(spark, data_dir))


def lineage_select_changed(
    spark: SparkSession,
    data_dir: str,
    changed_folders: Sequence[str] = ("seeds/", "models/intermediate/"),
) -> DataFrame:
    """Select the nodes to build, test and reuse after changes to files in `changed_folders`."""
    return dependencies.build_change_plan(*read_graph(spark, data_dir), changed_folders)


def lineage_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that fan out to many leaf models."""
    return dependencies.leaf_fanout(build_direct_edges(read_nodes(spark, data_dir)))


def lineage_rejoins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant intermediate nodes between a parent and its direct child."""
    return dependencies.find_rejoins(build_direct_edges(read_nodes(spark, data_dir)))


def lineage_edge_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependencies that violate the layer or exposure rules."""
    return dependencies.find_edge_violations(
        build_direct_edges(read_nodes(spark, data_dir))
    )


def lineage_duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find database tables declared by more than one source."""
    return conventions.find_duplicate_sources(read_nodes(spark, data_dir))


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model test and documentation coverage."""
    return conventions.check_coverage(read_nodes(spark, data_dir))


def lineage_model_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models missing a primary key test or layer prefix, and public models missing a contract or documentation."""
    return conventions.find_model_gaps(read_nodes(spark, data_dir))


def lineage_misplaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose files are in the wrong folder."""
    return conventions.find_misplaced_files(*read_graph(spark, data_dir))


def lineage_code_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count and keyword-weighted complexity of each model's SQL."""
    return code.compute_complexity(read_nodes(spark, data_dir))


def lineage_hard_coded_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hard-coded table references in model SQL."""
    return code.hard_coded_references(read_nodes(spark, data_dir))


def lineage_direct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direct edge with its surrogate key and the id, type and layer of its parent and child."""
    node_columns = [
        f"{role}_{suffix}"
        for role in ("parent", "child")
        for suffix in ("id", "type", "layer")
    ]
    return build_keyed_edges(read_nodes(spark, data_dir)).select(
        "edge_key", *node_columns
    )


def lineage_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which model columns are documented and which are tested."""
    return conventions.column_coverage(read_nodes(spark, data_dir))


def lineage_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every rule and count the violating nodes per package and rule."""
    nodes = read_nodes(spark, data_dir)
    store = create_scratch_store(spark, "audit")
    return scorecard.count_findings_by_package(
        scorecard.all_findings(nodes, store, audit.read_exemptions(spark))
    )
