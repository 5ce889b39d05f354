"""Document quality filters based on text statistics and distance from per-language distributions.

Natural prose has a stable distribution of character classes and common words, unlike menus, all-caps
text and symbol noise. Both distributions are profiled per language over the whole corpus, and each
document is compared with a profile by Jensen-Shannon distance. Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.arrays import evaluate_once
from lorehouse.functions.values import is_true
from lorehouse.llm.steps import temp_column_name, store, with_struct_fields
from lorehouse.llm.words import WORD_PATTERN, null_to_empty, split_words
from lorehouse.operators.constants import to_array_literal, collect_scalar
from lorehouse.operators.reshape import union_by_name

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Matches most characters in prose. These are stripped first, so the classes below scan only the remainder.
_PLAIN_TEXT = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}]+"
_RARE_CLASSES = {
    "upper case": r"\p{Lu}",
    "digits": r"\p{N}",
    "punctuation": r"[\p{P}&&[^#*%&@/\\_]]",
}
_CHAR_BINS = len(_RARE_CLASSES) + 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Distances range from 0 to 1. Short texts deviate from their language profile through sampling noise,
    so the expected divergence, scaled by `chance_margin`, is allowed on top of each threshold. Texts with
    fewer than `min_chars_compared` characters or `min_words_compared` words skip that distance check.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    chance_margin: float = 1.0
    min_chars_compared: int = 100
    min_words_compared: int = 50


def build_language_profiles(
    docs: DataFrame,
    common_words: int = 20,
    min_words: int = 2000,
    max_languages: int = 200,
) -> DataFrame:
    """Build one profile per `lang` with its most frequent `words`, their `word_shares`, and its `char_shares`.

    The last elements of the share arrays cover all other words and whitespace, respectively. Null counts as
    a separate language. Languages with fewer than `min_words` words are dropped so that mislabeled junk cannot
    become its own baseline. Only the top `max_languages` by text size are profiled, which bounds the result.
    """
    word, count = F.col("word"), F.col("count")
    word_counts = store(
        docs.select("lang", F.explode(split_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(count.desc(), word))
    top_words = word_counts.withColumn("rank", rank).filter(
        F.col("rank") <= common_words
    )

    # Classify characters once per distinct word. Any characters outside of words are whitespace.
    class_counts = [
        F.sum(count * per_word)
        for per_word in _char_counts(F.length(word), F.col("rare"))
    ]
    words_by_lang = word_counts.withColumn("rare", _rare_chars(word)).groupBy("lang")
    lang_sizes = docs.groupBy("lang").agg(F.sum(F.length("text")).alias("n_chars"))
    partial_stats = [
        lang_sizes.orderBy(F.desc("n_chars"), "lang").limit(max_languages),
        top_words.select("lang", F.struct("rank", "word", "count").alias("top")),
        words_by_lang.agg(
            F.sum(count).alias("n_words"), F.array(*class_counts).alias("chars")
        ),
    ]
    totals = [F.max(name).alias(name) for name in ("chars", "n_chars", "n_words")]
    stats = store(
        union_by_name(partial_stats)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("top")).alias("top"), *totals)
    )
    return stats.filter(
        F.isnotnull("n_chars") & (F.col("n_words") >= min_words)
    ).select(
        "lang",
        "n_words",
        F.col("top.word").alias("words"),
        _to_distribution(F.col("top.count"), F.col("n_words")).alias("word_shares"),
        _to_distribution(F.col("chars"), F.col("n_chars")).alias("char_shares"),
    )


def evaluate_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, language profile distances, and the `kept` flag to each document.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
    an earlier line) and `n_repeat_words` (words covered by a repeated 8-gram).
    `base_failed` flags too few words or too much repetition; empty or null text has zero words.

    Language labels can be wrong or missing, so `reference_lang` is the language with the most top words
    present in the document, with ties going to the larger language. `char_distance` and `word_distance`
    are null and ignored when there are no words or no profiles. Rows are evaluated independently.
    """
    text = null_to_empty("text")
    temp_cols = [temp_column_name() for _ in range(3)]
    words, rare_chars, n_chars, n_words = map(F.col, [*temp_cols, "n_words"])
    tokenized = docs.withColumns(
        dict(
            zip(
                temp_cols,
                [split_words(text), _rare_chars(text), F.length(text)],
                strict=True,
            )
        )
    )
    scored = with_struct_fields(
        tokenized.withColumns(_text_counts(text, words, rare_chars)),
        _language_distances(words, rare_chars, n_chars, profiles),
    )
    word_bins = collect_scalar(profiles.select(F.max(F.size("word_shares")))) or 1

    def exceeds_threshold(
        distance_col: str, threshold: float, bins: int, size: Column, min_size: int
    ) -> Column:
        sampling_bias = F.try_divide(F.lit(bins - 1), 8 * math.log(2) * size)
        return is_true(
            (size >= min_size)
            & (
                F.col(distance_col) ** 2
                > threshold**2 + rules.chance_margin * sampling_bias
            )
        )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold(
        "char_distance",
        rules.max_char_distance,
        _CHAR_BINS,
        n_chars,
        rules.min_chars_compared,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        word_bins,
        n_words,
        rules.min_words_compared,
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
    }
    return scored.withColumns(flags).drop(*temp_cols)


def _text_counts(text: Column, words: Column, rare_chars: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(rare_chars, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _language_distances(
    words: Column, rare_chars: Column, n_chars: Column, profiles: DataFrame
) -> Column:
    """Return a struct of the closest language and both distances. Requires the `_text_counts` columns."""
    profile_array = to_array_literal(profiles)
    vocabulary = sorted(
        {word for row in profiles.select("words").collect() for word in row.words}
    )
    char_counts = F.array(*_char_counts(F.col("word_chars"), rare_chars))

    def find_closest_profile(distinct_words: Column) -> Column:
        def overlap_key(profile: Column) -> Column:
            return F.struct(
                F.size(F.array_intersect(profile["words"], distinct_words)),
                profile["n_words"],
                profile.alias("reference"),
            )

        return F.array_max(F.transform(profile_array, overlap_key))["reference"]

    def compute_distances(common_words: Column, profile: Column) -> Column:
        word_counts = F.transform(
            profile["words"],
            lambda word: F.size(common_words)
            - F.size(F.array_remove(common_words, word)),
        )
        return F.struct(
            profile["lang"].alias("reference_lang"),
            _jensen_shannon_distance(
                _to_distribution(char_counts, n_chars), profile["char_shares"]
            ).alias("char_distance"),
            _jensen_shannon_distance(
                _to_distribution(word_counts, F.col("n_words")), profile["word_shares"]
            ).alias("word_distance"),
        )

    def compare_to_closest_profile(common_words: Column) -> Column:
        return evaluate_once(
            evaluate_once(F.array_distinct(common_words), find_closest_profile),
            lambda profile: compute_distances(common_words, profile),
        )

    return evaluate_once(
        F.filter(words, lambda word: word.isin(vocabulary)), compare_to_closest_profile
    )


def _rare_chars(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN_TEXT, "")


def _char_counts(word_chars: Column, rare_chars: Column) -> list[Column]:
    """Return character counts for lowercase letters, each rare class, and all other symbols."""
    class_counts = [
        F.regexp_count(rare_chars, F.lit(pattern)) for pattern in _RARE_CLASSES.values()
    ]
    return [
        word_chars - F.length(rare_chars),
        *class_counts,
        F.length(rare_chars) - reduce(add, class_counts),
    ]


def _window_hashes(words: Column) -> Column:
    """Hash the 8-gram starting at each word (null if incomplete). Each step doubles the n-gram length."""

    def double_window(hashes: Column, length: int) -> Column:
        def combine_hashes(ngram_hashes: Column) -> Column:
            shifted = F.slice(ngram_hashes, length + 1, F.size(ngram_hashes))
            return F.zip_with(
                ngram_hashes,
                shifted,
                lambda left, right: left.bitwiseXOR(
                    F.shiftrightunsigned(right, length)
                ),
            )

        return evaluate_once(hashes, combine_hashes)

    return reduce(
        double_window, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Most texts take the fast path: all n-gram hashes are distinct, so nothing repeats. Otherwise
    the n-grams themselves are sorted so that duplicates become adjacent.
    """
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.array_join(F.slice(words, pos, REPEAT_WINDOW), " ").alias("words"),
            pos.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        return _total(
            F.transform(
                positions,
                lambda pos, i: F.least(
                    pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(_window_hashes(words)))
            > F.size(words) - REPEAT_WINDOW + 1,
            0,
        )
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _total(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _to_distribution(counts: Column, total: Column) -> Column:
    """Normalize the counts by `total`, appending a final bin for the remainder."""
    with_remainder = evaluate_once(
        counts.cast("array<bigint>"),
        lambda arr: F.array_append(arr, total - _total(arr)),
    )
    return F.transform(with_remainder, lambda count: F.try_divide(count, total))


def _jensen_shannon_distance(p_dist: Column, q_dist: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two distributions."""

    def divergence_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    terms = F.zip_with(
        p_dist, q_dist, lambda p, q: divergence_term(p, q) + divergence_term(q, p)
    )
    return F.sqrt(F.abs(_total(terms, "double")))
