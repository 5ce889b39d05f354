"""Exact substring deduplication: remove passages repeated in the corpus using seed-and-extend matching.

1. Winnow. In each window of `min_words` words, the n-gram of `anchor_words` words with the minimum hash
   is the anchor. Identical windows have identical anchors, and only about one word in twelve starts one.
2. Seed. An anchor that occurs at two or more positions is a seed. Each occurrence is extracted together
   with the windows that it anchors.
3. Extend. All occurrences of a seed are joined to one of them, the pivot, and the match is extended
   word by word in both directions. A match of at least `min_words` marks both sides as duplicates.
4. If a seed occurs three or more times, two occurrences may match each other beyond their match with
   the pivot. Windows left unmatched by step 3 are therefore compared by hash within each seed.

This avoids an all-pairs comparison of a seed's occurrences: even a passage shared by a third of the
corpus costs one comparison per occurrence, and no duplicate is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.steps import (
    temp_column_name,
    store,
    make_text_udf,
    with_struct_fields,
)
from lorehouse.llm.words import WordBatch, hash_ngrams, text_digest
from lorehouse.operators.joins import join_dimension
from lorehouse.operators.reshape import union_by_name

_ANCHOR_SCHEMA = "seed bigint, start int, at int, end int"
_ANCHOR_FIELDS = ["seed", "start", "at", "end"]
_END_OF_TEXT = 2**31 - 1


def strip_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Remove from `text` every window of `min_words` words that occurs more than once in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within a single document. Adds `n_words` (before removal), `n_removed` and `repeats`, the maximal
    removed spans as word offsets [`start`, `end`). The remaining text keeps its whitespace, and null
    texts and texts without duplicates are unchanged. No ID column is required: duplicate rows are
    emptied unless they have fewer than `min_words` words. `anchor_words` only affects performance.
    """
    result_col = temp_column_name()
    return with_struct_fields(
        _with_repeats_removed(docs, result_col, min_words, anchor_words),
        F.col(result_col).dropFields("left"),
    ).drop(result_col)


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 12
) -> DataFrame:
    """Like `strip_repeated_passages`, but add no columns and drop documents whose words are all removed."""
    result_col = temp_column_name()
    is_fully_removed = F.col(result_col)["n_removed"] == F.greatest(
        F.col(result_col)["n_words"], F.lit(1)
    )
    return (
        _with_repeats_removed(docs, result_col, min_words, anchor_words)
        .filter(~is_fully_removed)
        .drop(result_col)
    )


def _with_repeats_removed(
    docs: DataFrame, result_col: str, min_words: int, anchor_words: int
) -> DataFrame:
    """Remove repeated passages from `text` and add the output of `_remove_spans` as the struct `result_col`."""
    if min(min_words, anchor_words) < 1:
        raise ValueError("passages and anchors need at least one word")
    spans = _find_repeated_spans(
        docs.select(text_digest("text").alias("key"), "text"),
        min_words,
        min(anchor_words, min_words),
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans_by_text = spans.groupBy(F.col("key").alias(key_col)).agg(
        F.collect_set(F.array("start", "end")).alias(spans_col)
    )
    return_type = "left string, n_words bigint, n_removed bigint, repeats array<struct<start int, end int>>"
    return (
        join_dimension(
            docs.withColumn(key_col, text_digest("text")), spans_by_text, key_col
        )
        .withColumn(
            result_col,
            make_text_udf(docs.sparkSession, _remove_spans, return_type)(
                "text", spans_col
            ),
        )
        .withColumn("text", F.coalesce(F.col(result_col)["left"], "text"))
        .drop(key_col, spans_col)
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) that together cover all repeated windows."""
    spark = texts.sparkSession
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = store(
        texts.select(
            "key",
            F.inline(
                make_text_udf(spark, winnow, f"array<struct<{_ANCHOR_SCHEMA}>>")("text")
            ),
        )
    )

    # Handle exact duplicate texts here: they share a key, so they count as a single occurrence below.
    duplicate_keys = (
        anchors.filter(F.col("start") == 0)
        .groupBy("key")
        .count()
        .filter(F.col("count") > 1)
    )
    full_text_spans = duplicate_keys.select(
        "key", F.lit(0).alias("start"), F.lit(_END_OF_TEXT).alias("end")
    )

    matches = store(_extend_seeds(_find_seed_occurrences(texts, anchors), min_words))
    unmatched_windows = matches.select("key", "seed", F.inline("left_over"))
    duplicate_hashes = (
        unmatched_windows.groupBy("seed", "window").count().filter(F.col("count") > 1)
    )
    duplicate_windows = join_dimension(
        unmatched_windows, duplicate_hashes, "seed", "window", how="inner"
    )
    window_spans = duplicate_windows.select(
        "key", "start", (F.col("start") + min_words).alias("end")
    )
    return union_by_name(
        [full_text_spans, matches.select(F.inline("repeats")), window_spans]
    )


def _find_seed_occurrences(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each occurrence of a repeated anchor with its context words, `before` (reversed) and `after`."""
    position_hash = F.xxhash64("key", "at")
    seeds = (
        anchors.groupBy("seed")
        .agg((F.min(position_hash) < F.max(position_hash)).alias("shared"))
        .filter("shared")
    )
    seed_anchors = join_dimension(anchors, seeds.select("seed"), "seed", how="inner")
    anchors_by_text = seed_anchors.groupBy("key").agg(
        F.collect_set(F.array(*_ANCHOR_FIELDS)).alias("anchors")
    )
    context_udf = make_text_udf(
        texts.sparkSession,
        _extract_anchor_context,
        f"array<struct<{_ANCHOR_SCHEMA}, before string, after string>>",
    )
    texts_with_seeds = texts.dropDuplicates(["key"]).join(anchors_by_text, "key")
    return store(
        texts_with_seeds.select("key", F.inline(context_udf("text", "anchors")))
    )


def _extend_seeds(occurrences: DataFrame, min_words: int) -> DataFrame:
    """Match each occurrence against its seed's pivot, returning `repeats` and the unmatched windows (`left_over`)."""
    pivot = F.min(F.struct("key", "at", "before", "after"))
    pivots = (
        occurrences.groupBy("seed")
        .agg(pivot.alias("pivot"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    start, anchor_pos, end, left, right = map(
        F.col, ["start", "at", "end", "left", "right"]
    )
    extended = (
        join_dimension(occurrences, pivots, "seed", how="inner")
        .filter(
            (F.col("key") != F.col("pivot.key")) | (anchor_pos != F.col("pivot.at"))
        )
        .withColumns(
            {
                "left": _common_prefix_length("before", anchor_pos - start),
                "right": _common_prefix_length("after", end - anchor_pos),
            }
        )
    )

    def build_span(key_col: str, pos: Column) -> Column:
        return F.struct(
            F.col(key_col).alias("key"),
            (pos - left).alias("start"),
            (pos + right).alias("end"),
        )

    def hash_window(window_start: Column) -> Column:
        words = _first_words("before", anchor_pos - window_start), _first_words(
            "after", window_start + min_words - anchor_pos
        )
        return F.struct(window_start.alias("start"), F.xxhash64(*words).alias("window"))

    repeats = F.when(
        left + right >= min_words,
        F.array(
            build_span("key", anchor_pos), build_span("pivot.key", F.col("pivot.at"))
        ),
    )
    window_starts = F.sequence(start, end - min_words)
    unmatched_starts = F.filter(
        window_starts,
        lambda pos: ~pos.between(anchor_pos - left, anchor_pos + right - min_words),
    )
    unmatched_windows = F.when(
        F.col("n") > 2, F.transform(unmatched_starts, hash_window)
    )
    return extended.select(
        "key", "seed", repeats.alias("repeats"), unmatched_windows.alias("left_over")
    )


def _common_prefix_length(context_col: str, context_length: Column) -> Column:
    """Count the leading words of `context_col` that an occurrence shares with its pivot."""
    context = F.col(context_col)
    pivot_context = F.col(f"pivot.{context_col}")
    word_matches = F.zip_with(
        F.split(context, " "), F.split(pivot_context, " "), lambda x, y: x.eqNullSafe(y)
    )
    return (
        F.when(context == pivot_context, context_length)
        .otherwise(F.array_position(word_matches, False) - 1)
        .cast("int")
    )


def _first_words(context_col: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(context_col), F.lit(" "), count)


def _winnow(texts: list[bytes], min_words: int, anchor_words: int) -> pa.Array:
    """Select each text's anchors, returning the hash, word offset (`at`) and span of anchored windows for each."""
    words = WordBatch(texts)
    hashes = hash_ngrams(words.hashes, anchor_words)

    # Pack the position into the low 32 bits, so a window's minimum identifies its leftmost minimum hash.
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = min_words - anchor_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    text_indices, window_starts = words.window_starts(min_words)
    anchor_positions = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    last = np.flatnonzero(np.diff(anchor_positions, append=-1))
    word_offsets = (
        np.array(
            [
                window_starts[first],
                anchor_positions[first],
                window_starts[last] + min_words,
            ]
        )
        - words.bounds[text_indices[first]]
    )
    fields = [
        hashes[anchor_positions[first]].view(np.int64),
        *word_offsets.astype(np.int32),
    ]
    offsets = np.searchsorted(text_indices[first], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _ANCHOR_FIELDS)
    )


def _extract_anchor_context(texts: list[bytes], anchors: pa.ListArray) -> pa.ListArray:
    """Return each text's anchors with the context words on either side."""
    offsets, rows = _flatten_lists(anchors, 4)
    before, after = [], []
    for words, text_anchors in zip(
        map(bytes.split, texts), np.split(rows[:, 1:], offsets[1:-1]), strict=True
    ):
        for start, anchor_pos, end in text_anchors.tolist():
            before.append(b" ".join(words[start:anchor_pos][::-1]))
            after.append(b" ".join(words[anchor_pos:end]))
    contexts = [
        pa.array(context, pa.binary()).view(pa.string()) for context in (before, after)
    ]
    fields = [rows[:, 0], *rows[:, 1:].T.astype(np.int32), *contexts]
    names = [*_ANCHOR_FIELDS, "before", "after"]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names))


def _remove_spans(texts: list[bytes], spans: pa.ListArray) -> list[tuple]:
    """Return (remaining text or None if unchanged, word count, removed word count, merged spans) for each text."""
    words, (offsets, rows), results = WordBatch(texts), _flatten_lists(spans, 2), []
    for i, (text, text_spans) in enumerate(
        zip(texts, np.split(rows, offsets[1:-1]), strict=True)
    ):
        word_starts = words.starts[words.bounds[i] : words.bounds[i + 1]]
        repeats, remaining_text = [], None
        if len(text_spans):
            repeats = _merge_spans(np.minimum(text_spans, len(word_starts)))
            byte_offsets = [
                0,
                *np.append(word_starts - words.text_starts[i], len(text))[
                    np.ravel(repeats)
                ],
                len(text),
            ]
            remaining_text = b"".join(
                text[start:end]
                for start, end in zip(
                    byte_offsets[::2], byte_offsets[1::2], strict=True
                )
            ).strip()
        results.append(
            (
                remaining_text,
                len(word_starts),
                sum(end - start for start, end in repeats),
                repeats,
            )
        )
    return results


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Sort the spans and merge those that overlap or are adjacent."""
    starts, ends = np.sort(spans, axis=0).T
    gaps = starts[1:] > ends[:-1]
    return list(
        zip([starts[0], *starts[1:][gaps]], [*ends[:-1][gaps], ends[-1]], strict=True)
    )


def _flatten_lists(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of rows into list offsets and a matrix with `width` columns. Null lists are treated as empty."""
    offsets = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
    return offsets, lists.flatten().flatten().to_numpy().reshape(-1, width)
