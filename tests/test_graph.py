"""Test graph traversals against brute force on graphs with cycles, diamonds, a hub and a long chain."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lorehouse.functions.bitmaps import decode_bitmap_word
from lorehouse.operators import graph
from tests.support import make_df, collect_sorted_rows


def tangle(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    forward_edges = {tuple(sorted(rng.sample(range(24), 2))) for _ in range(30)}
    return sorted(
        forward_edges
        | {(0, node) for node in range(1, 24, 3)}
        | {(19, 20), (20, 21), (21, 19)}
    )


GRAPHS = {
    "tangle": tangle(3),
    "long_chain": list(pairwise(range(17))),
    "closed_circle_with_tails": [
        (0, 1),
        (1, 2),
        (2, 0),
        (2, 3),
        (3, 4),
        (5, 4),
        (5, 6),
        (4, 7),
    ],
    "long_cycle_behind_a_chain": [*pairwise(range(22)), (20, 9)],
}


def enumerate_simple_paths(edges: list[tuple[int, int]]) -> list[list[int]]:
    """Return all paths with at least one edge and no repeated nodes."""
    paths = [list(edge) for edge in edges]
    for path in paths:
        paths.extend(
            [*path, child]
            for parent, child in edges
            if parent == path[-1] and child not in path
        )
    return paths


@pytest.fixture(params=GRAPHS)
def edges(request) -> list[tuple[int, int]]:
    return GRAPHS[request.param]


@pytest.fixture
def links(spark, edges):
    return make_df(spark, edges, "parent_id int, child_id int")


@pytest.mark.parametrize("limit", [1, 5])
def test_simple_paths_and_flags_match_brute_force(edges, links, limit):
    paths_df = graph.simple_paths(
        links.withColumn("low", F.col("parent_id") < 12), limit
    )
    expected = [
        (path, len(path) - 1, max(path[:-1]) < 12)
        for path in enumerate_simple_paths(edges)
        if len(path) <= limit + 1
    ]
    assert collect_sorted_rows(paths_df, "nodes", "distance", "low") == sorted(expected)


def shortest_path_lengths(paths) -> list[tuple]:
    lengths_by_endpoints = defaultdict(list)
    for start, end, length in paths:
        lengths_by_endpoints[start, end].append(length)
    return sorted(
        (*endpoints, min(lengths))
        for endpoints, lengths in lengths_by_endpoints.items()
    )


@pytest.mark.parametrize(
    "edges", ["tangle", "long_cycle_behind_a_chain"], indirect=True
)
def test_descendant_sets_and_distances_match_brute_force(edges, links):
    remapped_edges_df = links.select(
        *[(F.col(column) * 9 - 100).alias(column) for column in links.columns]
    )
    descendants_df = graph.descendant_sets(remapped_edges_df).select(
        "parent_id", F.explode(decode_bitmap_word("word", "bits")), "distance"
    )
    paths = [
        [node * 9 - 100 for node in path] for path in enumerate_simple_paths(edges)
    ]
    assert collect_sorted_rows(descendants_df) == shortest_path_lengths(
        (path[0], path[-1], len(path) - 1) for path in paths
    )


@pytest.mark.parametrize(
    ("edges", "limit"),
    [("long_cycle_behind_a_chain", None), ("tangle", 3)],
    indirect=["edges"],
)
def test_multi_source_shortest_distances(spark, edges, links, limit, monkeypatch):
    monkeypatch.setattr(graph, "PASSES_PER_STRIDE", 2)
    sources = [("a", 0), ("b", 3), ("b", 19), ("b", 19)]
    paths = [*enumerate_simple_paths(edges), [0], [3], [19]]
    expected = shortest_path_lengths(
        (origin, path[-1], len(path) - 1)
        for origin, node in sources
        for path in paths
        if path[0] == node
    )
    distances_df = graph.shortest_distances(
        make_df(spark, sources, "origin string, node int"), links, limit
    )
    assert collect_sorted_rows(distances_df) == [
        row for row in expected if limit is None or row[2] <= limit
    ]


def test_topological_levels_converge_in_few_passes_on_long_chain(spark, monkeypatch):
    materialize_spy = Mock(wraps=graph.materialize_measured)
    monkeypatch.setattr(graph, "materialize_measured", materialize_spy)
    chain_df = make_df(
        spark, [*pairwise(range(300)), (0, 299)], "parent_id int, child_id int"
    )
    assert collect_sorted_rows(graph.topological_levels(chain_df)) == [
        (node, node) for node in range(1, 300)
    ]
    assert materialize_spy.call_count < 15


def test_simple_paths_avoid_partition_skew_on_high_degree_hub(spark):
    hub_edges = [edge for node in range(1, 700) for edge in ((-node, 0), (0, node))]
    edges_df = make_df(spark, hub_edges, "parent_id int, child_id int")
    two_hop_paths_df = (
        graph.simple_paths(edges_df, 2)
        .withColumn("task", F.spark_partition_id())
        .filter("distance = 2")
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(two_hop_paths_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 699**2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_topological_levels_match_brute_force_and_are_null_when_blocked_by_cycles(
    edges, links
):
    paths = enumerate_simple_paths(edges)
    cycle_nodes = {path[0] for path in paths if (path[-1], path[0]) in edges}
    blocked_nodes = {path[-1] for path in paths if path[0] in cycle_nodes}
    expected = [
        (
            node,
            (
                None
                if node in blocked_nodes
                else max(len(path) - 1 for path in paths if path[-1] == node)
            ),
        )
        for node in sorted({child for _, child in edges})
    ]
    assert collect_sorted_rows(graph.topological_levels(links)) == expected
