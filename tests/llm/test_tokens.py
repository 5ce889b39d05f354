"""Test token counts and IDs against the `tokenizers` library run on full texts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lorehouse.llm import queries
from lorehouse.llm.tables import read_table
from lorehouse.llm.token_counts import TokenCounter, count_tokens, merged_length
from lorehouse.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, text_of
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "'re",
    "'ll",
    "s",
]
FRAGMENTS += [
    "the",
    "e",
    "qz",
    "é",
    "ß",
    "星",
    "🚀",
    "12",
    "٣",
    ".",
    "!?",
    "<|endoftext|>",
    "<|",
    "\x00",
    "\u0301",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_batch_tokenization_matches_tokenizers_library(
    vocabulary, counter, library_ids, texts
):
    encoded = [text.encode() for text in texts]
    expected = list(map(library_ids, texts))
    assert [ids.tolist() for ids in vocabulary.encode(encoded)] == expected
    assert counter.count(encoded).tolist() == list(map(len, expected))


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merged_length("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert merged_length("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert merged_length("", {}) == 0


def test_counts_tokens_in_edge_cases_and_long_inputs_without_shuffle(
    spark, vocabulary, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, text_of(generate_words("long", 60_000))),
        (2, "".join(generate_words("word", 20_000))),
        (3, " " * 5000),
    ]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert Counter(collect_sorted_rows(counts_df, "doc_id", "n_tokens")) == Counter(
        (doc_id, len(library_ids(text))) for doc_id, text in rows
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_sample_corpus_token_counts_match_tokenizers_library(
    spark, small_dir, library_ids
):
    texts = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == [
        (*row, row[2] > 512) for row in sizes
    ]
