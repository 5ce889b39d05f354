"""Test repeated passage removal against a brute-force n-gram count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lorehouse.expected import expected_sql
from lorehouse.llm import queries
from lorehouse.llm.substrings import strip_repeated_passages, drop_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edited, generate_words, text_of
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force(rows: list[tuple], width: int) -> Counter:
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(
        rows, tokenized_docs, ngrams_by_doc, strict=True
    ):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(width)
        }
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return results


def assert_equals_brute_force(
    spark, rows: list[tuple], width: int, anchor_words: int
) -> None:
    stripped_rows = strip_repeated_passages(
        documents(spark, rows), width, anchor_words
    ).collect()
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in stripped_rows
    )
    assert actual == brute_force(rows, width)


def test_matches_brute_force_on_shared_passages_near_duplicates_and_edge_cases(spark):
    passage = generate_words("passage", 60)
    base = generate_words("base", 300)
    texts = [
        text_of(
            generate_words(i, i % 40),
            passage[i % 9 : 60 - i % 23],
            generate_words(-i, i % 7),
        )
        for i in range(90)
    ]
    texts += [text_of(edited(edited(base, 3, i % 4), 2, i)) for i in range(20)]
    texts += [
        text_of(generate_words("long", 150_000), passage),
        "la " * 500,
        "ha " * 35,
        text_of(generate_words("own", 40) * 2),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(950, text_of(generate_words("twice", 35)))] * 2,
    ]
    assert_equals_brute_force(spark, rows, 35, 12)


@pytest.mark.parametrize(("width", "anchor_words"), [(12, 3), (9, 20)])
def test_two_word_vocabulary_where_most_matches_miss_the_pivot(
    spark, width, anchor_words
):
    rng = random.Random(width)
    rows = [
        (doc_id, text_of(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, rows, width, anchor_words)


def test_preserves_remaining_whitespace_and_reports_maximal_repeats(spark):
    rows = [
        (1, "x\n\ny a b\tc d z\n w"),
        (2, "a b c d"),
        (3, " left  alone\n"),
        (4, None),
    ]
    stripped_df = strip_repeated_passages(documents(spark, rows), min_words=3)
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "repeats", "key") == [
        (1, "x\n\ny z\n w", [(2, 6)], "extra"),
        (2, "", [(0, 4)], "extra"),
        (3, " left  alone\n", [], "extra"),
        (4, None, [], "extra"),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, "a b c"), (3, ""), (4, None)])
    deduplicated_df = drop_repeated_passages(docs_df, min_words=3)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_words") == [
        (1, "d", "extra"),
        (3, "", "extra"),
        (4, None, "extra"),
    ]


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_dir),
        expected_sql("repeated_passages"),
        medium_dir,
    )
