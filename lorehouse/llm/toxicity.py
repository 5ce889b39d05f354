"""Score document toxicity with a string-kernel support vector machine (SVM).

The SVM scores sentences, and a document's score is the maximum over its sentences. The kernel between
two sentences is the sum of the subsequence kernel over their words. With Nystrom landmarks, a
sentence's margin is therefore a sum of per-word scores, and each distinct word is scored only once.

Sentence-level training examples are derived from document-level labels. Every sentence in a clean
document is clean, and the highest-scoring ones are used as hard negatives. Positive examples are
sentences from toxic documents that contain a word stem rarely seen in clean documents.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.sentences import Sentences, normalize_word
from lorehouse.llm.steps import store, make_text_udf
from lorehouse.llm.string_kernel import LandmarkKernel, fit_svm
from lorehouse.llm.words import BoundedCache, null_to_empty, sorted_distinct
from lorehouse.operators.reshape import union_by_name

# SVM misclassification costs for original sentences and for the obfuscated copies used as data augmentation.
MISCLASSIFICATION_COST = 10.0
OBFUSCATION_COST = 1.0

# Each toxic document contributes its top-scoring sentence, plus up to two more with comparably high stem odds.
STEM_LENGTHS_BYTES = (4, 6, 8)
MAX_TOXIC_SENTENCES = 3
TOXIC_ODDS_THRESHOLD = 3

_BATCH_BYTES = 2 * 2**20
_SENTENCE_BATCH_SIZE = 1000

Sentence = tuple[str, ...]


class ToxicityModel:
    """A fitted SVM, defined by its landmark words, their weights and a bias."""

    def __init__(self, landmarks: Sequence[str], weights: Sequence[float], bias: float):
        self.landmarks = list(landmarks)
        self.weights = np.array(weights, np.float32)
        self.bias = bias

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        return np.array(self._remembered_scores(words))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return a score in [0, 1] for each text, where 0.5 corresponds to a margin of 0."""
        sentences = Sentences(texts)
        top_scores, _ = sentences.leading(self.word_scores(sentences.vocabulary), 1)
        return np.round((1 + np.tanh(top_scores[:, 0] + self.bias)) / 2, 5)

    @cached_property
    def _remembered_scores(self) -> BoundedCache[float]:
        kernel = LandmarkKernel(self.landmarks)

        def score_words(words: list[bytes]) -> list[float]:
            scores = np.zeros(len(words))
            for indices, block in kernel.blocks(
                [normalize_word(word) for word in words]
            ):
                scores[indices] = block @ self.weights
            return scores.tolist()

        return BoundedCache(score_words)

    def __reduce__(self):
        """Pickle the model without its cache; each worker builds its own."""
        return ToxicityModel, (self.landmarks, self.weights, self.bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_landmarks: int = 256,
    sample_rows: int = 3000,
    sample_bytes: int = 5 * 2**20,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    Training uses a deterministic, ID-based sample of at most `sample_rows` documents and `sample_bytes`
    of text per class. Rows with a null ID or label are dropped, documents with conflicting labels are
    treated as toxic, and identical texts are deduplicated. If either class has no examples, the model
    classifies every document as clean.
    """
    sample = _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    return fit_texts(
        [text for text, _ in sample], [is_toxic for _, is_toxic in sample], n_landmarks
    )


def fit_texts(
    texts: list[bytes], is_toxic: Sequence[bool], n_landmarks: int
) -> ToxicityModel:
    """Fit the SVM on labelled texts, using their highest-scoring sentences as training examples."""
    if len(set(is_toxic)) < 2:
        return ToxicityModel([], [], -1.0)
    sentences = Sentences(texts)
    is_toxic = np.array(is_toxic)
    odds = _compute_stem_odds(sentences, is_toxic)
    # The fourth power lets one strongly predictive word outweigh a sentence of weakly predictive ones.
    top_scores, candidates = sentences.leading(odds**4, MAX_TOXIC_SENTENCES)
    meets_threshold = top_scores >= np.minimum(
        top_scores[:, :1], np.maximum(top_scores[:, :1] / 4**4, TOXIC_ODDS_THRESHOLD**4)
    )
    positives = [
        sentences.spelled(sentence, odds)
        for sentence in candidates[is_toxic][meets_threshold[is_toxic]]
    ]

    def mine_hard_negatives(scores: np.ndarray) -> list[Sentence]:
        top_scores, top_sentences = sentences.leading(scores, 1)
        return [
            sentences.spelled(sentence, scores)
            for sentence in top_sentences[~is_toxic, 0][
                np.argsort(-top_scores[~is_toxic, 0])
            ]
        ]

    # An initial fit reveals which clean words the kernel scores as false positives.
    stem_negatives = mine_hard_negatives(odds)
    kernel_negatives = mine_hard_negatives(
        fit_sentences(positives, stem_negatives, n_landmarks).word_scores(
            sentences.vocabulary
        )
    )
    return fit_sentences(
        positives,
        list(dict.fromkeys(chain(*zip(stem_negatives, kernel_negatives, strict=True)))),
        n_landmarks,
    )


def fit_sentences(
    toxic: Sequence[Sentence], clean: Sequence[Sentence], n_landmarks: int
) -> ToxicityModel:
    """Fit the SVM on labelled sentences, each a tuple of words with the highest-scoring word first.

    These first words become the landmarks, half from each class. Each toxic sentence is augmented with
    a copy that has a random letter inserted into that word, to make the model robust to obfuscation.
    """
    toxic_landmarks = [
        word
        for word, _ in Counter(sentence[0] for sentence in toxic).most_common(
            n_landmarks // 2
        )
    ]
    kernel = LandmarkKernel(
        list(dict.fromkeys([*toxic_landmarks, *(sentence[0] for sentence in clean)]))[
            :n_landmarks
        ]
    )
    examples = [*toxic, *map(_make_obfuscator(), toxic), *clean]
    kernel_sums = []
    for start in range(0, len(examples), _SENTENCE_BATCH_SIZE):
        batch = examples[start : start + _SENTENCE_BATCH_SIZE]
        kernel_matrix = kernel.matrix([word for sentence in batch for word in sentence])
        kernel_sums += [
            part.sum(axis=0)
            for part in np.split(
                kernel_matrix, np.cumsum([len(sentence) for sentence in batch])[:-1]
            )
        ]
    feature_map = kernel.nystrom_map()
    sizes = [len(toxic), len(toxic), len(clean)]
    costs = np.repeat(
        [MISCLASSIFICATION_COST, OBFUSCATION_COST, MISCLASSIFICATION_COST], sizes
    )
    weights, bias = fit_svm(
        np.array(kernel_sums) @ feature_map,
        np.repeat([True, True, False], sizes),
        costs,
    )
    return ToxicityModel(kernel.landmarks, feature_map @ weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1], where 0.5 or higher means toxic.

    The score depends only on the text, which is not truncated. Empty and null texts get the low,
    bias-only score. Rows are scored independently, without a shuffle.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, leaving the schema unchanged."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.score(texts),
        "double",
        _BATCH_BYTES,
    )("text")


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple]:
    """Sample (text, label) pairs within both per-class limits, preferring short texts as they localize toxicity best."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    class_dfs = doc_labels.filter("toxic"), doc_labels.filter("NOT toxic")
    sampled_labels = union_by_name(
        df.orderBy(F.xxhash64("doc_id")).limit(max_rows) for df in class_dfs
    )
    texts = docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
    labelled = store(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    text_length = F.length("text")
    bytes_by_class = Counter()
    length_cutoffs = dict.fromkeys([True, False], max_bytes + 1)
    for length, is_toxic, count in sorted(
        labelled.groupBy(text_length, "toxic").count().collect()
    ):
        bytes_by_class[is_toxic] += length * count
        if bytes_by_class[is_toxic] > max_bytes:
            length_cutoffs[is_toxic] = min(length_cutoffs[is_toxic], length)
    sample = labelled.filter(
        text_length
        < F.when(F.col("toxic"), length_cutoffs[True]).otherwise(length_cutoffs[False])
    )
    return sorted((bytes(text), is_toxic) for text, is_toxic in sample.collect())


def _compute_stem_odds(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Estimate each word's initial weight as the smoothed ratio of toxic to clean documents containing its stem."""
    words_by_text = sentences.words_by_text()
    text_indices = np.repeat(
        np.arange(len(words_by_text)), [len(words) for words in words_by_text]
    )
    word_ids = np.concatenate(words_by_text)
    prefixes = np.array(sentences.vocabulary, "S8").view("<u8")
    scores = np.zeros(len(prefixes))
    for stem_length in STEM_LENGTHS_BYTES:
        _, stem_ids = np.unique(prefixes << 8 * (8 - stem_length), return_inverse=True)
        text_stem_pairs = sorted_distinct(text_indices << 32 | stem_ids[word_ids])
        doc_freq = np.bincount(text_stem_pairs & 0xFFFFFFFF)
        toxic_doc_freq = np.bincount(
            text_stem_pairs & 0xFFFFFFFF, is_toxic[text_stem_pairs >> 32]
        )
        scores = np.maximum(
            scores, (toxic_doc_freq / (doc_freq - toxic_doc_freq + 1))[stem_ids]
        )
    return scores


def _make_obfuscator() -> Callable[[Sentence], Sentence]:
    rng = random.Random(0)

    def obfuscate(sentence: Sentence) -> Sentence:
        word = sentence[0]
        pos = rng.randint(1, max(len(sentence[0]) - 1, 1))
        return (
            word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:],
            *sentence[1:],
        )

    return obfuscate
