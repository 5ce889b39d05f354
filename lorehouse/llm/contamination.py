"""Benchmark contamination detection: find documents that contain exact or lightly edited benchmark items."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.edit_search import ItemIndex, Tolerance
from lorehouse.llm.steps import temp_column_name, store, make_text_udf

# Bytes of benchmark text to index and broadcast at once. Larger benchmarks take several passes over the corpus.
INDEX_BYTES = 4 * 2**20

_MATCHES_TYPE = "array<struct<item_id bigint, n_edits int, start int, end int>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add `matches`, the `benchmark` items (`item_id`, `text`) found in each document, and a `contaminated` flag.

    Matching ignores case and ASCII punctuation. Each match describes the item's closest occurrence
    (the first, on ties): its edit distance `n_edits` and its word span [`start`, `end`).
    Empty and null texts on either side never match. Duplicate items count once, and items without
    an id are reported with a null id. Documents are searched independently, without a shuffle.
    """
    result = _with_matches(docs, "matches", benchmark, tolerance, index_bytes)
    return result.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Drop the rows that `find_benchmark_items` would flag, preserving the schema of `docs`."""
    matches_col = temp_column_name()
    return (
        _with_matches(docs, matches_col, benchmark, tolerance, INDEX_BYTES)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    tolerance: Tolerance,
    index_bytes: int,
) -> DataFrame:
    items = (
        benchmark.filter(F.col("text") != "")
        .select("item_id", F.col("text").cast("binary"))
        .distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / index_bytes
    )
    result = docs.withColumn(output_col, F.array().cast(_MATCHES_TYPE))
    for block in range(n_blocks):
        # Materialize between passes so that a worker holds only one index in memory at a time.
        result = store(result) if block else result
        matches = _match_item_block(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            ),
            tolerance,
        )
        result = result.withColumn(
            output_col, F.sort_array(F.concat(output_col, matches))
        )
    return result


def _match_item_block(items: DataFrame, tolerance: Tolerance) -> Column:
    """Broadcast an index of one block of items and return a column of their matches in `text`."""
    rows = sorted(items.collect(), key=lambda row: row.text)
    index = ItemIndex([bytes(row.text) for row in rows], tolerance)
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        (index, [row.item_id for row in rows])
    )

    def search(texts: list[bytes]) -> list[list[tuple]]:
        index, item_ids = broadcast_index.value
        return [
            [(item_ids[item], *match) for item, *match in matches]
            for matches in index.find(texts)
        ]

    return make_text_udf(items.sparkSession, search, _MATCHES_TYPE)("text")
