"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from lorehouse.expected import expected_sql
from lorehouse.llm import near_duplicates, queries
from lorehouse.llm.components import connected_components
from lorehouse.llm.minhash import ChosenPath
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edited, generate_words, text_of
from tests.support import assert_matches_sql, make_df, collect_sorted_rows


def brute_force_duplicate_groups(rows: list[tuple]) -> Counter:
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in word_lists
    ]
    groups = [{row_index} for row_index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged = groups[i] | groups[j]
            groups = [
                merged if row_index in merged else group
                for row_index, group in enumerate(groups)
            ]
    min_ids = [
        min({rows[row_index][0] for row_index in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    )


def collect_duplicate_groups(spark, rows: list[tuple], **settings) -> Counter:
    groups_df = near_duplicates.find_near_duplicate_groups(
        documents(spark, rows), ChosenPath(**settings)
    )
    return Counter(map(tuple, groups_df.collect()))


def test_grouping_handles_chains_threshold_boundary_long_texts_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    chain_words = generate_words("drift", 400)
    at_threshold = generate_words("exact", 104)
    below_threshold = generate_words("short", 104)
    long_doc = generate_words("long", 20_000)
    texts = [text_of(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        text_of(at_threshold),
        text_of(at_threshold[:79]),
        text_of(below_threshold),
        text_of(below_threshold[:78]),
    ]
    texts += [
        *(text_of(edited(long_doc, 50, seed)) for seed in range(4)),
        "Few  WORDS",
        "few words",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "few\nwords")]
    assert collect_duplicate_groups(spark, rows) == brute_force_duplicate_groups(rows)


@pytest.mark.parametrize("max_depth", [3, 9])
def test_grouping_handles_clusters_much_larger_than_leaf_size(spark, max_depth):
    tight_base = generate_words("tight", 200)
    loose_base = generate_words("loose", 120)
    texts = [text_of(edited(tight_base, 1, seed)) for seed in range(120)] + [
        text_of(edited(tight_base, 7, seed)) for seed in range(5)
    ]
    texts += [text_of(edited(loose_base, 1 + seed % 6, seed)) for seed in range(100)]
    rows = list(enumerate(texts))
    assert collect_duplicate_groups(
        spark, rows, leaf_size=16, max_depth=max_depth, recall=0.9999
    ) == brute_force_duplicate_groups(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    words = generate_words("story", 80)
    docs_df = documents(
        spark,
        [
            (7, text_of(words)),
            (3, text_of(words[1:])),
            (None, text_of(words)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        {(3, text_of(words[1:])), *EDGE_CASE_ROWS}
    )


def test_collision_rate_meets_recall_at_threshold_and_is_low_for_dissimilar_pairs():
    lsh = ChosenPath()

    def measure_collision_rate(prefix_length: int) -> float:
        texts = [
            text_of(generate_words(seed, 104)[:size]).encode()
            for seed in range(500)
            for size in (104, prefix_length)
        ]
        signatures = pa.array([signature for _, _, signature in lsh.sketch(texts, 0)])
        nodes = lsh.branch(
            signatures, pa.array([list(range(lsh.trees))] * len(texts)), 0
        ).to_pylist()
        return (
            sum(
                not set(left).isdisjoint(right)
                for left, right in zip(nodes[::2], nodes[1::2], strict=True)
            )
            / 500
        )

    assert measure_collision_rate(79) >= lsh.recall
    assert measure_collision_rate(14) < 0.06


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges_df = make_df(
        spark,
        [*pairwise(chain), *[(99, leaf) for leaf in range(50, 60)], (70, 70)],
        "node int, root int",
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in [*range(51, 60), 99]
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_sample_corpus_near_duplicates_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        expected_sql("near_duplicates"),
        medium_dir,
    )
