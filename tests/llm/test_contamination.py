"""Test benchmark contamination detection against a reference dynamic programming edit distance."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lorehouse.llm import queries
from lorehouse.llm.contamination import drop_contaminated, find_benchmark_items
from lorehouse.llm.edit_search import ItemIndex, Tolerance, find_best_alignment
from lorehouse.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edited, generate_words, text_of
from tests.support import make_df, collect_sorted_rows


def reference_substring_edit_distance(item: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance from `item` to any substring of `text`, and the first best match's end offset."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(3)
    for _ in range(300):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert find_best_alignment(item, text) == reference_substring_edit_distance(
            item, text
        )


@pytest.mark.parametrize(
    "tolerance", [Tolerance(), Tolerance(edit_rate=0.2, recall=0.95)]
)
def test_index_finds_all_exact_copies_and_meets_recall_at_max_edits(tolerance):
    items = [generate_words(("item", size), size) for size in [*range(5, 70), 150]]
    index = ItemIndex([text_of(item).encode() for item in items], tolerance)

    def measure_recall(get_edit_count) -> float:
        injected = [
            (item_id, edited(item, get_edit_count(len(item)), (item_id, trial)))
            for item_id, item in enumerate(items)
            for trial in range(6)
        ]
        texts = [
            [*generate_words(i, i % 17), *copy, *generate_words(-i, i % 5)]
            for i, (_, copy) in enumerate(injected)
        ]
        matches_per_text = index.find([text_of(text).encode() for text in texts])
        hits = 0
        for (expected_id, _), text, matches in zip(
            injected, texts, matches_per_text, strict=True
        ):
            for item_id, edits, start, end in matches:
                assert (edits, end) == reference_substring_edit_distance(
                    items[item_id], text
                )
                assert (
                    edits
                    == reference_substring_edit_distance(
                        items[item_id], text[start:end]
                    )[0]
                    <= tolerance.edits(len(items[item_id]))
                )
                hits += item_id == expected_id
        return hits / len(injected)

    assert measure_recall(lambda size: 0) == 1
    assert measure_recall(tolerance.edits) > tolerance.recall - 0.03


@pytest.mark.parametrize(
    "index_bytes", [10**6, 200], ids=["one_pass", "several_passes"]
)
def test_matching_handles_long_reformatted_and_edge_case_rows(spark, index_bytes):
    first_item = generate_words("first", 30)
    second_item = generate_words("second", 12)
    items = [
        (1, text_of(first_item)),
        (1, text_of(first_item)),
        (None, text_of(second_item)),
        (3, None),
        (4, ""),
        (5, "same row"),
    ]
    rows = [
        (1, text_of(generate_words("long", 100_000), first_item)),
        (2, ",\n".join([*second_item, *first_item]).upper()),
        (3, text_of(first_item[:15], generate_words("other", 15))),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, items, "item_id bigint, text string")
    matches_df = find_benchmark_items(docs_df, benchmark_df, index_bytes=index_bytes)
    assert collect_sorted_rows(
        matches_df.filter("contaminated"), "doc_id", "matches"
    ) == [
        (1, [(1, 0, 100_000, 100_030)]),
        (2, [(None, 0, 0, 12), (1, 0, 12, 42)]),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, [(1, "So: one two three four five!"), *EDGE_CASE_ROWS])
    clean_df = drop_contaminated(
        docs_df,
        make_df(spark, [(1, "One two three four five")], "item_id bigint, text string"),
    )
    assert clean_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(clean_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    )


def test_sample_corpus_contamination_matches_substring_search(spark, medium_dir):
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    texts = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )
