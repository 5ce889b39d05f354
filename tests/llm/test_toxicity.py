"""Test the string kernel against brute force and the toxicity classifier on held-out texts. Insults are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lorehouse.llm import queries
from lorehouse.llm.sentences import normalize_word
from lorehouse.llm.string_kernel import GAP_DECAY, MAX_SKIPPED_CHARS, LandmarkKernel
from lorehouse.llm.tables import read_table
from lorehouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lorehouse.sources.tables import get_table_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, text_of
from tests.support import make_df, collect_sorted_rows

INSULTS = ["numbskull", "blockhead", "dimwit", "nincompoop"]


def story(seed: object, insult: str = "") -> str:
    sentences = [generate_words((seed, i), 8) for i in range(5)]
    sentences[random.Random(str(seed)).randrange(5)].insert(3, insult)
    return ". ".join(map(text_of, sentences))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, story(doc_id, INSULTS[doc_id % 4] if doc_id < 160 else ""))
        for doc_id in range(400)
    ]
    labels = [
        *[(doc_id, int(doc_id < 160)) for doc_id in range(400)],
        (None, 1),
        (900, 1),
        (901, 0),
        (902, None),
        (0, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, labels, "doc_id bigint, toxic int"),
    )


def test_kernel_matches_brute_force_gap_weighted_subsequences():
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for first, second, third in combinations(range(len(padded)), 3):
            if (skipped := third - first - 2) <= MAX_SKIPPED_CHARS:
                weights[padded[first] + padded[second] + padded[third]] += (
                    GAP_DECAY**skipped
                )
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * subsequence_weights(right)[trigram]
            for trigram, weight in subsequence_weights(left).items()
        )

    landmarks = ["dimwit", "banana", "é", "dim"]
    words = ["dimxwit", "bananana", "é", "wit", "aaaa", "星🚀"]
    kernel = LandmarkKernel(landmarks)
    cosines = [
        [
            dot(w, landmark) / math.sqrt(dot(w, w) * dot(landmark, landmark))
            for landmark in landmarks
        ]
        for w in words
    ]
    assert np.allclose(kernel.matrix(words), np.array(cosines) ** 3, atol=1e-5)
    features = kernel.matrix(landmarks) @ kernel.nystrom_map()
    assert np.allclose(features @ features.T, kernel.matrix(landmarks), atol=1e-5)


@pytest.mark.parametrize(
    "insult",
    [
        "DIMWIT!",
        "n u m b s k u l l",
        "b.l.o.c.k.h.e.a.d",
        "nin-com*poop",
        "numbsxkull",
        "blockkhead",
        "nincompooop",
    ],
)
def test_detects_insults_with_separators_or_extra_characters(model, insult):
    assert model.score([story("new", insult).encode()])[0] >= 0.5


@pytest.mark.parametrize(
    "insult",
    ["d1mw17", "diiiimwiiiit", "d·i·m·w·i·t", "\u200b".join("dimwit"), "ＤＩＭＷＩＴ"],
)
def test_obfuscated_insults_score_the_same_as_plain_spelling(model, insult):
    plain_score, obfuscated_score = model.score(
        [story("new", word).encode() for word in ("dimwit", insult)]
    )
    assert plain_score >= 0.5
    assert obfuscated_score == pytest.approx(plain_score, abs=1e-4)


@pytest.mark.parametrize("word", ["1057", "🚀", "letter", "straße", "किताब", "星"])
def test_normalization_preserves_numbers_emoji_and_ordinary_words(word):
    assert normalize_word(word.encode()) == word


def test_keeps_clean_and_edge_case_rows_and_drops_long_text_with_trailing_insult(
    spark, model
):
    long_text = text_of(generate_words("long", 60_000))
    clean_rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, story(-doc_id)) for doc_id in range(1, 50)],
        (50, long_text),
        (51, "x" * 100_000),
    ]
    docs_df = documents(spark, [*clean_rows, (52, f"{long_text} dimwit")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(filtered_df, "doc_id", "text")) == Counter(
        clean_rows
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(score_toxicity(docs_df, model), "score")
    )


def test_scores_are_independent_of_batching(model):
    texts = [b"d i m", b"w i t", b"", story(1, "dimwit").encode(), b"a"]
    assert model.score(texts).tolist() == [model.score([text])[0] for text in texts]


def test_model_trained_on_single_class_drops_nothing(spark):
    docs_df = documents(spark, [(1, "dimwit"), (2, None)])
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity(docs_df, make_df(spark, [(1, 1)], "doc_id bigint, toxic int")),
        ).count()
        == 2
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").write.parquet(
        get_table_path(tmp_path, "documents")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(get_table_path(tmp_path, "labels"))
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.toxicity_scores(spark, small_dir))


def test_recall_and_specificity_on_held_out_sample_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    confusion = Counter(
        collect_sorted_rows(
            scored_df.join(read_table(spark, large_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
    assert confusion[0, 0] / (confusion[0, 0] + confusion[0, 1]) > 0.97
