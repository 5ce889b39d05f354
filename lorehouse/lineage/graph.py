"""Build the nodes and edges of the model dependency graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.keys import surrogate_key
from lorehouse.functions.rules import first_match
from lorehouse.functions.values import is_true
from lorehouse.lineage.settings import Layers
from lorehouse.operators.reshape import unnest
from lorehouse.sources.scratch import materialize
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import read_table

# Materializations that are recomputed on every read, and those that are persisted as tables.
UNMATERIALIZED = ("view", "ephemeral")
MATERIALIZED = ("table", "incremental")

# Node columns copied onto each edge, mapped to their suffix in `parent_*` and `child_*`.
EDGE_NODE_COLUMNS = {
    "unique_id": "id",
    "resource_type": "type",
    "layer": "layer",
    "materialization": "materialization",
    "access_level": "access",
}


def has_resource_type(*resource_types: str) -> Column:
    """Check whether a node has one of the given resource types."""
    return F.col("resource_type").isin(*resource_types)


def has_text(text: Column | str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return is_true(F.length(text) > 0)


def _folder_layer(path: Column, folders: Mapping[str, str]) -> Column:
    """Return the layer of the folder whose first occurrence is furthest right in the path."""

    def build_candidate(position: Column, layer: str | None) -> Column:
        return F.struct(
            position.alias("at"), F.lit(layer).cast("string").alias("layer")
        )

    # A missing folder has position 0. The null-layer sentinel sorts above that, but below any folder in the path.
    candidates = [
        build_candidate(F.instr(path, f"/{folder}/"), layer)
        for folder, layer in folders.items()
    ]
    return F.array_max(F.array(build_candidate(F.lit(1), None), *candidates))["layer"]


def build_active_nodes(resources: DataFrame, layers: Layers | None = None) -> DataFrame:
    """Drop disabled resources and add the full name, file location, layer and, for tests, the tested node."""
    layers = layers or Layers()
    name, path = F.col("name"), F.col("file_path")
    full_name_rules = [
        (has_resource_type("source"), F.concat("source_name", F.lit("."), name)),
        (has_text("model_version"), F.concat(name, F.lit(".v"), "model_version")),
    ]
    file_name = F.substring_index(path, "/", -1)
    prefix_layer = first_match(
        (name.startswith(prefix), layer) for prefix, layer in layers.prefixes.items()
    )
    active_nodes = resources.filter(F.coalesce("is_enabled", F.lit(True))).withColumns(
        {
            "resource_name": first_match(full_name_rules, name),
            "directory_path": F.left(path, F.length(path) - F.length(file_name)),
            "file_name": file_name,
            "prefix_layer": F.when(has_resource_type("model"), prefix_layer),
            "folder_layer": F.when(
                has_resource_type("model"), _folder_layer(path, layers.folders)
            ),
            "is_described": has_text("description"),
            "subject_id": F.when(
                has_resource_type("test"), F.try_element_at("depends_on", F.lit(-1))
            ),
        }
    )
    return active_nodes.withColumn(
        "layer",
        F.when(
            has_resource_type("model"),
            F.coalesce("prefix_layer", "folder_layer", F.lit("other")),
        ),
    )


def build_direct_edges(
    nodes: DataFrame, node_columns: Mapping[str, str] = EDGE_NODE_COLUMNS
) -> DataFrame:
    """Return one row per parent-child pair, excluding test nodes."""

    def prefix_columns(role: str) -> list[Column]:
        return [
            F.col(column).alias(f"{role}_{suffix}")
            for column, suffix in node_columns.items()
        ]

    buildable_nodes = nodes.filter(~has_resource_type("test"))
    declared_edges = unnest(
        buildable_nodes,
        F.array_distinct("depends_on"),
        "parent_id",
        *prefix_columns("child"),
    )
    non_self_edges = declared_edges.filter(F.col("parent_id") != F.col("child_id"))
    return non_self_edges.join(
        buildable_nodes.select(prefix_columns("parent")), "parent_id"
    )


def read_nodes(
    spark: SparkSession, data_dir: str, layers: Layers | None = None
) -> DataFrame:
    """Read the active nodes from the `lineage_nodes` table in `data_dir`."""
    return build_active_nodes(read_table(spark, data_dir, "lineage_nodes"), layers)


def read_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the active nodes and return them with their edges."""
    nodes = read_nodes(spark, data_dir)
    return nodes, build_direct_edges(nodes)


def build_keyed_edges(nodes: DataFrame) -> DataFrame:
    """Return `build_direct_edges` with the surrogate key `edge_key` added."""
    return build_direct_edges(nodes).withColumn(
        "edge_key", surrogate_key("parent_id", "child_id")
    )


def build_indexed_graph(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-test nodes with a numeric index `node_no`, and their edges as index pairs.

    Nodes in the same package get nearby indices. The indices are materialized before use because
    they are non-deterministic and could change if recomputed.
    """
    sorted_nodes = nodes.filter(~has_resource_type("test")).sortWithinPartitions(
        "package_name"
    )
    buildable_nodes = sorted_nodes.select("unique_id", "resource_type", "depends_on")
    indexed_nodes = materialize(
        buildable_nodes.withColumn("node_no", F.monotonically_increasing_id())
    )
    edges = build_direct_edges(indexed_nodes, {"unique_id": "id", "node_no": "no"})
    return indexed_nodes, edges.select(
        F.col("parent_no").alias("parent_id"), F.col("child_no").alias("child_id")
    )


def with_neighbour_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's parent and child counts, in total and for the resource types that the audits use."""

    def build_neighbour_struct(node_role: str, neighbour_role: str) -> Column:
        return F.struct(
            F.col(f"{node_role}_id").alias("unique_id"),
            F.lit(neighbour_role).alias("role"),
            F.col(f"{neighbour_role}_type").alias("type"),
        )

    is_parent = F.col("role") == "parent"
    is_child = F.col("role") == "child"
    neighbour_type = F.col("type")
    count_conditions = {
        "parent_count": is_parent,
        "child_count": is_child,
        "model_parents": is_parent & (neighbour_type == "model"),
        "source_parents": is_parent & (neighbour_type == "source"),
        "model_children": is_child & (neighbour_type == "model"),
    }
    neighbours_df = edges.select(
        F.inline(
            F.array(
                build_neighbour_struct("child", "parent"),
                build_neighbour_struct("parent", "child"),
            )
        )
    )
    counts_df = neighbours_df.groupBy("unique_id").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    return nodes.join(counts_df, "unique_id", "left").fillna(0, list(count_conditions))


def store_graph(nodes: DataFrame, store: TableStore) -> DataFrame:
    """Write the `edges` and `nodes` tables, and return the stored nodes with their neighbour counts."""
    edges = store.save("edges", build_keyed_edges(nodes))
    return store.save(
        "nodes",
        with_neighbour_counts(
            nodes.drop("raw_code", "column_docs", "depends_on"), edges
        ),
    )
