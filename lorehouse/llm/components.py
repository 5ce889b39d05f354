"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.steps import materialize_and_count
from lorehouse.operators.joins import join_dimension


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, return each node with the smallest node in its component as `root`.

    The smallest node itself gets no row. In each iteration, a node picks its smallest neighbour as its
    parent, jumps to its grandparent, and reattaches its other edges to the parents. Path lengths halve
    every iteration, and only aggregations and joins are used, so a huge component is spread over all tasks.
    """

    def orient_edge(left: Column, right: Column) -> list[Column]:
        return [
            F.greatest(left, right).alias("node"),
            F.least(left, right).alias("root"),
        ]

    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    edges, n_changed = materialize_and_count(
        edges_df.filter(node != root).select(*orient_edge(node, root)), F.lit(True)
    )
    while n_changed:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = join_dimension(
            join_dimension(edges, parents, "node"),
            parents.toDF("root", "grandparent"),
            "root",
        )
        endpoints = orient_edge(
            F.when(root == parent, node).otherwise(parent),
            F.coalesce("grandparent", "root"),
        )
        updated = joined.select(
            *endpoints, ((root != parent) | F.isnotnull("grandparent")).alias("moved")
        )
        merged = (
            updated.filter(node != root)
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, n_changed = materialize_and_count(merged, F.col("moved"))
    return edges.select("node", "root")
