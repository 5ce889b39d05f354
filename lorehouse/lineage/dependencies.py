"""Dependency analysis: paths, build order, downstream impact and rule violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.bitmaps import bit_mask, word_index
from lorehouse.functions.rules import first_match
from lorehouse.functions.values import is_true
from lorehouse.lineage.graph import (
    MATERIALIZED,
    UNMATERIALIZED,
    has_resource_type,
    build_indexed_graph,
)
from lorehouse.lineage.settings import MAX_DISTANCE, Thresholds
from lorehouse.operators.graph import (
    topological_levels,
    descendant_sets,
    shortest_distances,
    reverse_edges,
    simple_paths,
)
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.ordering import ordered_string_agg
from lorehouse.operators.reshape import explode_rule_matches, union_by_name, unnest
from lorehouse.sources.scratch import materialize


def _has_unmaterialized_parent() -> Column:
    return is_true(F.col("parent_materialization").isin(*UNMATERIALIZED))


def find_all_paths(
    nodes: DataFrame, edges: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find all paths of up to `max_distance` edges, flagging those that pass only through views."""
    flagged_edges = edges.select(
        "parent_id", "child_id", _has_unmaterialized_parent().alias("is_view_chain")
    )
    paths_df = simple_paths(flagged_edges, max_distance).select(
        F.array_join("nodes", " > ").alias("path"),
        "parent_id",
        "child_id",
        "distance",
        "is_view_chain",
    )
    self_path_columns = [
        F.col("unique_id").alias(name) for name in ("path", "parent_id", "child_id")
    ]
    return union_by_name(
        [
            paths_df,
            nodes.filter(~has_resource_type("test")).select(
                *self_path_columns, F.lit(0).alias("distance")
            ),
        ]
    )


def find_view_chains(
    nodes: DataFrame,
    edges: DataFrame,
    threshold: int = Thresholds.view_chain,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Find models that depend on a chain of at least `threshold` unmaterialized nodes, with each chain's start node."""
    chains_df = simple_paths(
        edges.filter(_has_unmaterialized_parent()).select("parent_id", "child_id"),
        max_distance,
    )
    return (
        chains_df.filter(F.col("distance") >= threshold)
        .groupBy("parent_id", "child_id")
        .agg(
            F.count("*").alias("chain_count"), F.max("distance").alias("longest_chain")
        )
        .join(
            nodes.filter(has_resource_type("model")).select(
                F.col("unique_id").alias("child_id")
            ),
            "child_id",
            "left_semi",
        )
        .select("parent_id", "child_id", "chain_count", "longest_chain")
    )


def compute_build_order(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's topological build level, which is null for nodes blocked by a dependency cycle."""
    levels_df = (
        topological_levels(edges)
        .toDF("unique_id", "level")
        .withColumn("is_blocked", F.isnull("level"))
    )
    nodes_with_levels = (
        nodes.filter(~has_resource_type("test"))
        .join(levels_df, "unique_id", "left")
        .fillna({"is_blocked": False})
    )
    return nodes_with_levels.select(
        "unique_id",
        F.when(~F.col("is_blocked"), or_zero("level")).alias("build_level"),
        "is_blocked",
    )


def compute_downstream_impact(nodes: DataFrame) -> DataFrame:
    """Count the nodes, models and exposures downstream of each source and model, and report the maximum distance.

    Ancestor-descendant pairs far outnumber nodes, so descendants are counted with bitmaps instead of enumerated.
    """
    indexed_nodes, edges = build_indexed_graph(nodes)
    counted_types = ("model", "exposure")
    masks_df = indexed_nodes.groupBy(word_index("node_no").alias("word")).agg(
        *[
            F.bit_or(F.when(has_resource_type(node_type), bit_mask("node_no"))).alias(
                node_type
            )
            for node_type in counted_types
        ]
    )
    bits_by_type = {
        f"{node_type}_count": F.col("bits").bitwiseAND(F.col(node_type))
        for node_type in counted_types
    }
    count_columns = [
        F.sum(F.bit_count(bits)).alias(name)
        for name, bits in {"descendant_count": "bits", **bits_by_type}.items()
    ]
    downstream_df = (
        join_dimension(descendant_sets(edges), masks_df, "word")
        .groupBy(F.col("parent_id").alias("node_no"))
        .agg(*count_columns, F.max("distance").alias("farthest"))
    )
    start_nodes = indexed_nodes.filter(has_resource_type("source", "model")).select(
        "unique_id", "node_no"
    )
    return start_nodes.join(downstream_df, "node_no", "left").drop("node_no").fillna(0)


def find_upstream_sources(
    nodes: DataFrame,
    edges: DataFrame,
    node_filter: Column,
    max_distance: int | None = None,
) -> DataFrame:
    """Pair each node matching `node_filter` (as `origin`) with its upstream sources' columns and `distance`."""
    start_nodes = nodes.filter(node_filter).select(
        F.col("unique_id").alias("origin"), F.col("unique_id").alias("node")
    )
    upstream_df = shortest_distances(
        start_nodes, reverse_edges(edges), max_distance
    ).withColumnRenamed("node", "unique_id")
    return join_dimension(
        upstream_df, nodes.filter(has_resource_type("source")), "unique_id", how="inner"
    )


def find_consumer_sources(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the sources upstream of each exposure and metric at any depth, and whether they have freshness checks."""
    is_consumer = has_resource_type("exposure", "metric")
    consumer_types_df = (
        nodes.filter(is_consumer)
        .select("unique_id", "resource_type")
        .toDF("origin", "consumer_type")
    )
    return join_dimension(
        find_upstream_sources(nodes, edges, is_consumer), consumer_types_df, "origin"
    ).select(
        F.col("origin").alias("consumer_id"),
        F.col("unique_id").alias("source_id"),
        "consumer_type",
        "distance",
        is_true("has_freshness").alias("has_freshness"),
    )


def build_change_plan(
    nodes: DataFrame, edges: DataFrame, changed_folders: Sequence[str]
) -> DataFrame:
    """Select the nodes needed to validate changes in `changed_folders`, each with the first `reason` that applies.

    Nodes in those folders are `changed`, and their descendants are `downstream`, at their shortest `distance`.
    A `test` runs if it changed or depends on any of these. All their other direct dependencies are `reused` as is.
    """
    folders = F.lit(list(changed_folders)).cast("array<string>")
    is_changed = F.exists(folders, lambda folder: F.col("file_path").startswith(folder))
    is_test = has_resource_type("test")
    changed_df = nodes.filter(is_changed & ~is_test).select(
        F.lit(0).alias("origin"), F.col("unique_id").alias("node")
    )
    rebuild_df = shortest_distances(changed_df, edges).select(
        F.col("node").alias("unique_id"), "distance"
    )
    annotated_nodes = nodes.select(
        "unique_id", "resource_type", "depends_on", is_changed.alias("touched")
    )
    annotated_nodes = materialize(annotated_nodes.join(rebuild_df, "unique_id", "left"))

    def explode_dependencies(df: DataFrame) -> DataFrame:
        return unnest(df, "depends_on", "parent_id", "unique_id")

    rebuild_df = annotated_nodes.filter(F.isnotnull("distance"))
    tests_df = annotated_nodes.filter(is_test)
    affected_tests_df = explode_dependencies(tests_df).join(
        rebuild_df.select(F.col("unique_id").alias("parent_id")), "parent_id"
    )
    tests_df = tests_df.join(
        union_by_name([affected_tests_df, tests_df.filter("touched")]).select(
            "unique_id"
        ),
        "unique_id",
        "left_semi",
    )
    required_ids_df = (
        explode_dependencies(union_by_name([rebuild_df, tests_df]))
        .select(F.col("parent_id").alias("unique_id"))
        .distinct()
    )
    reused_df = annotated_nodes.filter(F.isnull("distance") & ~is_test).join(
        required_ids_df, "unique_id", "left_semi"
    )
    distance = F.col("distance")
    reason = first_match(
        [(distance == 0, "changed"), (distance > 0, "downstream"), (is_test, "test")],
        "reused",
    )
    return union_by_name([rebuild_df, tests_df, reused_df]).select(
        "unique_id", reason.alias("reason"), "distance"
    )


def leaf_fanout(edges: DataFrame, threshold: int = Thresholds.leaf_fanout) -> DataFrame:
    """Find nodes with at least `threshold` leaf models as direct children, and list those models."""
    parents_df = edges.select(F.col("parent_id").alias("child_id")).distinct()
    leaves_df = join_dimension(
        edges.filter(F.col("child_type") == "model"),
        parents_df,
        "child_id",
        how="left_anti",
    )
    leaf_edges = materialize(leaves_df.select("parent_id", "child_id"))
    fanout_df = ordered_string_agg(
        leaf_edges, "parent_id", "child_id", name="leaf_children", size="leaf_count"
    )
    return fanout_df.filter(F.col("leaf_count") >= threshold)


def find_rejoins(edges: DataFrame) -> DataFrame:
    """Find nodes that depend on a parent both directly and through an intermediate node with only one child.

    Starting from single-child intermediate nodes yields at most one candidate per edge, whereas enumerating
    two-hop paths would produce the cross product of a hub's parents and children.
    """
    edge_pairs = edges.select("parent_id", "child_id")
    single_child_nodes = (
        edge_pairs.groupBy(F.col("parent_id").alias("middle_id"))
        .agg(F.count("*").alias("children"), F.min("child_id").alias("child_id"))
        .filter(F.col("children") == 1)
    )
    candidates_df = join_dimension(
        edge_pairs.withColumnRenamed("child_id", "middle_id"),
        single_child_nodes,
        "middle_id",
        how="inner",
    )
    return candidates_df.join(
        edge_pairs, ["parent_id", "child_id"], "left_semi"
    ).select("parent_id", "middle_id", "child_id")


def find_edge_violations(edges: DataFrame) -> DataFrame:
    """Find edges that violate layer ordering or feed an exposure from an unsuitable parent."""
    parent_layer = F.col("parent_layer")
    child_layer = F.col("child_layer")
    downstream_layers = ("intermediate", "marts")
    from_source = F.col("parent_type") == "source"
    from_model = F.col("parent_type") == "model"
    to_exposure = F.col("child_type") == "exposure"
    from_unmaterialized_model = from_model & ~is_true(
        F.col("parent_materialization").isin(*MATERIALIZED)
    )
    rules = {
        "staging_on_staging": (child_layer == "staging") & (parent_layer == "staging"),
        "staging_on_downstream": (child_layer == "staging")
        & parent_layer.isin(*downstream_layers),
        "downstream_on_source": child_layer.isin(*downstream_layers) & from_source,
        "exposure_on_unstored": to_exposure & (from_source | from_unmaterialized_model),
        "exposure_on_private": to_exposure
        & ~is_true(from_model & (F.col("parent_access") == "public")),
    }
    return explode_rule_matches(edges, rules, "rule_name", "parent_id", "child_id")
