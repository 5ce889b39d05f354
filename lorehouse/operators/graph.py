"""Traversals of a directed graph given as distinct `parent_id`, `child_id` edges without self-loops.

Each iteration is a join whose result is written to the shared checkpoint directory, so query plans stay
short and a lost executor costs at most one iteration. All functions accept cyclic graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import or_zero
from lorehouse.functions.bitmaps import bit_mask, decode_bitmap_word, word_index
from lorehouse.operators.joins import join_dimension, salted_join
from lorehouse.operators.reshape import union_by_name
from lorehouse.sources.scratch import materialize, materialize_measured

# Breadth-first search doubles its stride once the depth reaches this multiple of the current stride.
PASSES_PER_STRIDE = 12


def _join_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Join each materialized `head` path to every `tail` that starts at its end, salting high-degree nodes."""
    keyed_heads = heads.select(
        F.col("child_id").alias("via"), F.struct("*").alias("head")
    )
    return salted_join(
        keyed_heads,
        tails.select(F.col("parent_id").alias("via"), F.struct("*").alias("tail")),
        "via",
    )


def simple_paths(edges: DataFrame, max_distance: int) -> DataFrame:
    """Find all paths of 1 to `max_distance` edges with no repeated nodes.

    Returns each path's endpoints, `nodes` and `distance`. Any additional column in `edges` must be a
    boolean flag, which is true for a path if it is true for all of its edges.

    Each longer path decomposes uniquely into a known path of maximum length followed by another known
    path. Each iteration therefore doubles the search depth, so eight edges take three joins.
    """
    flag_cols = [
        name for name in edges.columns if name not in ("parent_id", "child_id")
    ]
    new_paths = edges.select(
        "parent_id",
        "child_id",
        F.array("parent_id", "child_id").alias("nodes"),
        F.lit(1).alias("distance"),
        *flag_cols,
    )
    known_paths: list[DataFrame] = []
    depth = 1
    while depth < max_distance:
        known_paths.append(materialize(new_paths))
        heads = known_paths[-1].filter(F.col("distance") == depth)
        tails = union_by_name(known_paths).filter(
            F.col("distance") <= max_distance - depth
        )
        tail_nodes = F.slice("tail.nodes", 2, F.col("tail.distance"))
        new_paths = (
            _join_paths(heads, tails)
            .filter(~F.arrays_overlap("head.nodes", tail_nodes))
            .select(
                "head.parent_id",
                "tail.child_id",
                F.concat("head.nodes", tail_nodes).alias("nodes"),
                (F.col("tail.distance") + depth).alias("distance"),
                *[
                    (F.col(f"head.{flag}") & F.col(f"tail.{flag}")).alias(flag)
                    for flag in flag_cols
                ],
            )
        )
        depth *= 2
    return union_by_name([*known_paths, new_paths]).filter(
        F.col("distance") <= max_distance
    )


def descendant_sets(edges: DataFrame) -> DataFrame:
    """Return a bitmap (`word`, `bits`) of the other reachable nodes for each `parent_id` and shortest `distance`.

    Node IDs must be numeric, and nearby IDs are packed into the same row. Each iteration doubles
    the search depth and writes only the newly reached nodes.
    """
    child = F.col("child_id")
    distance = F.col("distance")
    frontier = edges.groupBy(
        "parent_id", word_index(child).alias("word"), F.lit(1).alias("distance")
    ).agg(F.bit_or(bit_mask(child)).alias("bits"))
    preceding = (
        Window.partitionBy("parent_id", "word")
        .orderBy("distance")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    self_mask = F.when(word_index("parent_id") == F.col("word"), bit_mask("parent_id"))
    visited_mask = or_zero(F.bit_or("bits").over(preceding)).bitwiseOR(
        or_zero(self_mask)
    )
    frontiers, depth = [], 1
    while True:
        frontier, metrics = materialize_measured(frontier, farthest=F.max(distance))
        frontiers.append(frontier)
        visited = union_by_name(frontiers)
        if metrics["farthest"] != depth:
            return visited
        end_nodes = F.explode(decode_bitmap_word("word", "bits")).alias("child_id")
        extended = _join_paths(
            frontier.filter(distance == depth).select("parent_id", end_nodes), visited
        ).select(
            "head.parent_id",
            "tail.word",
            "tail.bits",
            (F.col("tail.distance") + depth).alias("distance"),
        )
        merged = (
            union_by_name([visited, extended])
            .groupBy("parent_id", "word", "distance")
            .agg(F.bit_or("bits").alias("bits"))
        )
        deduplicated = merged.withColumn(
            "bits", F.col("bits").bitwiseAND(F.bitwise_not(visited_mask))
        )
        frontier = deduplicated.filter((distance > depth) & (F.col("bits") != 0))
        depth = 2 * depth


def shortest_distances(
    sources: DataFrame, edges: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Find the shortest `distance` per origin and node by breadth-first search from `sources` (`origin`, `node`).

    An origin may have multiple source nodes, all at distance 0. Only newly reached nodes are expanded,
    and the search ends when there are none. In deep graphs, the stride (hops per iteration) grows.
    """
    hops = materialize(
        edges.select("parent_id", "child_id", F.lit(1).alias("distance"))
    )
    frontier = sources.select(
        "origin", F.col("node").alias("child_id"), F.lit(0).alias("distance")
    ).distinct()
    frontiers, depth, stride = [], 0, 1
    while True:
        frontier, metrics = materialize_measured(frontier, farthest=F.max("distance"))
        frontiers.append(frontier)
        if metrics["farthest"] != depth or (
            max_distance is not None and depth >= max_distance
        ):
            visited = union_by_name(frontiers).withColumnRenamed("child_id", "node")
            return (
                visited
                if max_distance is None
                else visited.filter(F.col("distance") <= max_distance)
            )
        if depth >= PASSES_PER_STRIDE * stride:
            hops = materialize(_relax_distances(hops, hops, "parent_id", stride, hops))
            stride = 2 * stride
        frontier = _relax_distances(
            union_by_name(frontiers), frontier, "origin", depth, hops
        ).filter(F.col("distance") > depth)
        depth += stride


def _relax_distances(
    visited: DataFrame, frontier: DataFrame, start: str, depth: int, hops: DataFrame
) -> DataFrame:
    """Extend `frontier` paths of length `depth` by `hops` and merge with `visited`, keeping the shortest distances."""
    extended = _join_paths(frontier.filter(F.col("distance") == depth), hops).select(
        f"head.{start}",
        "tail.child_id",
        (F.col("tail.distance") + depth).alias("distance"),
    )
    return (
        union_by_name([visited, extended])
        .groupBy(start, "child_id")
        .agg(F.min("distance").alias("distance"))
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of each edge, for upstream traversal."""
    return edges.select(
        F.col("child_id").alias("parent_id"), F.col("parent_id").alias("child_id")
    )


def topological_levels(edges: DataFrame) -> DataFrame:
    """Return each `child_id`'s longest incoming path length as `level`, or null if on or downstream of a cycle.

    A single-parent node's level is a fixed offset from the root of its chain. Chains are therefore
    contracted to weighted edges first, and only multi-parent nodes are resolved iteratively.
    """
    edges = edges.select("parent_id", "child_id")
    edges = materialize(
        join_dimension(
            edges,
            edges.groupBy("child_id").agg(F.count("*").alias("parents")),
            "child_id",
        )
    )
    chains = _find_chain_roots(edges.filter(F.col("parents") == 1))
    fan_in_edges = join_dimension(
        edges.filter(F.col("parents") > 1),
        chains.withColumnRenamed("child_id", "parent_id"),
        "parent_id",
    )
    contracted_edges = fan_in_edges.select(
        F.coalesce("top", "parent_id").alias("top"),
        "child_id",
        "parents",
        (or_zero("length") + 1).alias("length"),
    )
    roots = edges.select(F.col("parent_id").alias("child_id")).subtract(
        edges.select("child_id")
    )
    levels = _propagate_levels(roots, materialize(contracted_edges))
    chain_nodes = join_dimension(
        chains, levels.withColumnRenamed("child_id", "top"), "top"
    )
    return union_by_name(
        [
            chain_nodes.select(
                "child_id", (F.col("level") + F.col("length")).alias("level")
            ),
            edges.filter(F.col("parents") > 1)
            .select("child_id")
            .distinct()
            .join(levels, "child_id", "left"),
        ]
    )


def _find_chain_roots(single_parent_edges: DataFrame) -> DataFrame:
    """Find each single-parent node's nearest ancestor whose in-degree is not 1 (`top`) and the path `length` to it.

    Uses pointer jumping: each iteration replaces a node's `top` with that ancestor's `top`, doubling the
    length. A chain that forms a cycle has no root, so its nodes keep a `top` on that cycle.
    """
    chains = single_parent_edges.select(
        "child_id", F.col("parent_id").alias("top"), F.lit(1).alias("length")
    )
    prev_moved_count = None
    while True:
        updated = join_dimension(
            chains, chains.toDF("top", "higher", "further"), "top"
        ).select(
            "child_id",
            F.coalesce("higher", "top").alias("top"),
            (F.col("length") + or_zero("further")).alias("length"),
            F.isnotnull("higher").alias("moved"),
        )
        updated, metrics = materialize_measured(updated, moved=F.count_if("moved"))
        chains = updated.drop("moved")
        if metrics["moved"] in (0, prev_moved_count):
            return chains
        prev_moved_count = metrics["moved"]


def _propagate_levels(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the `level` of the roots and of every node whose `parents` can all be resolved.

    Each iteration writes only the previously unresolved nodes that have at least one resolved parent.
    """
    is_resolved = F.col("heard") == F.col("parents")
    active = roots.withColumns(dict.fromkeys(["parents", "heard", "level"], F.lit(0)))
    resolved_batches = []
    while True:
        active, metrics = materialize_measured(active, settled=F.count_if(is_resolved))
        resolved_batches.append(active.filter(is_resolved).select("child_id", "level"))
        if not metrics["settled"]:
            return union_by_name(resolved_batches)
        messages = edges.join(resolved_batches[-1].toDF("top", "level"), "top").select(
            "child_id",
            "parents",
            F.lit(1).alias("heard"),
            (F.col("level") + F.col("length")).alias("level"),
        )
        active = (
            union_by_name([active.filter(~is_resolved), messages])
            .groupBy("child_id", "parents")
            .agg(F.sum("heard").alias("heard"), F.max("level").alias("level"))
        )
