"""Test quality counts and distances against pure-Python references. The low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lorehouse.llm import queries
from lorehouse.llm.quality import evaluate_quality, build_language_profiles
from lorehouse.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, text_of
from tests.support import get_physical_plan, collect_sorted_rows

STOPWORD_TRANSLATIONS = {"the": "le", "of": "de", "and": "et", "to": "à"}


def translate_stopwords(words: list[str]) -> list[str]:
    return [STOPWORD_TRANSLATIONS.get(word, word) for word in words]


CORPUS = [
    (
        doc_id,
        text_of(
            translate_stopwords(generate_words(doc_id, 300))
            if doc_id % 2
            else generate_words(doc_id, 400)
        ),
    )
    for doc_id in range(30)
]


@pytest.fixture(scope="module")
def references(spark):
    lang = F.when(F.col("doc_id") == 99, "stray").when(F.col("doc_id") % 2 == 0, "en")
    docs_df = documents(
        spark, [*CORPUS, (99, text_of(generate_words("new", 200)).upper())]
    ).withColumn("lang", lang)
    return build_language_profiles(docs_df, common_words=4)


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(data.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def jensen_shannon(one: list[int], other: list[int]) -> float:
    distributions = [
        [count / sum(counts) for count in counts] for counts in (one, other)
    ]
    pairs = [*zip(*distributions, strict=True), *zip(*distributions[::-1], strict=True)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) / 2 for p, q in pairs if p))


def test_counts_match_reference_for_random_long_and_edge_case_texts(spark, references):
    rng = random.Random(8)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "#é|",
        "\u00a0",
        "🚀\t",
        "<%>",
    ]
    rows = [(i, "".join(rng.choices(parts[: 3 + i % 10], k=i))) for i in range(120)]
    rows += [*EDGE_CASE_ROWS, (950, text_of(generate_words("long", 30_000) * 2))]
    quality_df = evaluate_quality(documents(spark, rows), references)
    counts = collect_sorted_rows(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert Counter(counts) == Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )


def test_distances_match_jensen_shannon_reference(spark, references):
    def build_histograms(text: str) -> tuple[list[int], list[int]]:
        word_counts = Counter(text.split())
        stopword_counts = [word_counts[word] for word in STOPWORD_TRANSLATIONS]
        char_classes = [
            str.islower,
            str.isspace,
            str.isupper,
            str.isdigit,
            ".,".__contains__,
            "#+".__contains__,
        ]
        return [sum(map(predicate, text)) for predicate in char_classes], [
            *stopword_counts,
            word_counts.total() - sum(stopword_counts),
        ]

    text = f"{text_of(generate_words('sample', 90))}, Émile #42 + the end."
    english_histograms = [
        build_histograms(text) for doc_id, text in CORPUS if doc_id % 2 == 0
    ]
    totals = [
        list(map(sum, zip(*histograms, strict=True)))
        for histograms in zip(*english_histograms, strict=True)
    ]
    result = evaluate_quality(documents(spark, [(1, text)]), references).first()
    expected = tuple(map(jensen_shannon, build_histograms(text), totals))
    assert (result.char_distance, result.word_distance) == pytest.approx(expected)


def test_rejects_low_quality_text_and_keeps_prose_in_known_languages(spark, references):
    words = generate_words("new", 200)
    expected = {
        text_of(words): True,
        text_of(translate_stopwords(words)): True,
        text_of(words[:20]): True,
        text_of(words[:19]): False,
        text_of(
            [word for word in words if word not in STOPWORD_TRANSLATIONS][:49]
        ): True,
        text_of(word for word in words if word not in STOPWORD_TRANSLATIONS): False,
        text_of(words).upper(): False,
        "$$$ ".join(words): False,
        text_of(words, words[:35]): True,
        text_of(words, words[:36]): False,
        None: False,
    }
    quality_df = evaluate_quality(documents(spark, enumerate(expected)), references)
    assert collect_sorted_rows(quality_df, "doc_id", "kept") == list(
        enumerate(expected.values())
    )


def test_sample_corpus_quality_matches_labels_without_udfs_or_shuffles(
    spark, medium_dir
):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange")
        if operator in get_physical_plan(quality_df)
    ]
    labelled_df = quality_df.filter("n_words >= 20").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_rows(labelled_df, "quality", "kept")
    assert sum(label == prediction for label, prediction in outcomes) > 0.97 * len(
        outcomes
    )
