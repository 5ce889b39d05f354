"""Pack document chunks into fixed-length training sequences.

Bin packing is sequential, so chunks are repartitioned evenly into groups that each fit in one task,
and each group is packed independently. Every group is a representative sample of chunk lengths and
fills thousands of sequences, so the loss in packing efficiency is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorehouse.llm.steps import ship_package
from lorehouse.llm.words import null_to_empty

GROUP_BYTES = 32 * 2**20

# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 128


class BinPacker(Protocol):
    """A bin selection strategy that tracks equal-capacity open bins by their gap (remaining capacity)."""

    def choose(self, length: int) -> int:
        """Return the gap of the bin to use for a chunk, or the full capacity to open a new bin."""

    def change(self, gap: int, delta: int) -> None:
        """Adjust the number of open bins with this gap by `delta`."""


class SumOfSquares:
    """Places each chunk to minimize the sum of squared open-bin counts per gap (Csirik et al., 2006).

    This keeps many different gaps available, so later chunks often fit exactly. Ties go to the
    smallest gap. A new bin is opened only if the chunk fits in no open bin: opening one early helps
    on an unbounded stream, but uses about 2% more bins on a finite group.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bins = np.zeros(capacity, np.int64)

    def choose(self, length: int) -> int:
        bin_counts = self._bins
        gaps = np.flatnonzero(self._bins[length:]) + length
        if not len(gaps):
            return self._capacity
        cost_deltas = (
            2 * (bin_counts[gaps - length] - bin_counts[gaps]) + 1 + (gaps > length)
        )
        return int(gaps[cost_deltas.argmin()])

    def change(self, gap: int, delta: int) -> None:
        self._bins[gap] += delta


class BestFit:
    """Places each chunk in the smallest gap that fits it (Ding et al., 2024).

    A segment tree over the possible gaps stores the largest available gap in each range, so a
    lookup takes O(log capacity) regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 2 ** capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = [0] * (capacity + 1)
        self.change(capacity, 1)

    def choose(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def change(self, gap: int, delta: int) -> None:
        self._bins[gap] += delta
        node = self._leaves + gap
        max_gap = gap if self._bins[gap] else 0
        while node and self._largest[node] != max_gap:
            self._largest[node] = max_gap
            node, max_gap = node // 2, max(max_gap, self._largest[node ^ 1])


def place(
    lengths: np.ndarray, capacity: int, packer_factory: Callable[[int], BinPacker]
) -> tuple[np.ndarray, np.ndarray]:
    """Assign chunks to bins in the given order, and return each chunk's bin id and offset within the bin."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    packer = packer_factory(capacity)
    bins_by_gap = [[] for _ in range(capacity)]
    bin_ids, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        if (gap := packer.choose(length)) == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            packer.change(gap, -1)
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            packer.change(gap - length, 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def count_groups(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Return the number of groups needed for each to cover about `group_bytes` of source text."""
    total_bytes = docs.agg(
        F.sum(F.octet_length(null_to_empty("text")).cast("bigint") + _ROW_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / group_bytes)


def map_groups(
    chunks: DataFrame,
    n_groups: int,
    func: Callable[[int, pa.Table], pa.Table],
    output_schema: StructType | str,
) -> DataFrame:
    """Repartition into `n_groups` and call `func` with each partition's id and its chunks, longest first.

    Round-robin partitioning avoids key skew. Spark sorts rows before distributing them, so a
    retried task produces the same partition assignment.
    """
    ship_package(chunks.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield from func(
                TaskContext.get().partitionId(), pa.Table.from_batches(non_empty)
            ).to_batches()

    sort_cols = [
        F.desc("length"),
        "doc_id",
        "piece",
        *(["ids"] if "ids" in chunks.columns else []),
    ]
    return (
        chunks.repartition(n_groups)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(process_partition, output_schema)
    )


def pack_sequences(chunks: DataFrame, capacity: int, n_groups: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, using sum-of-squares packing.

    `chunks` has `doc_id`, `piece` and `length`, as produced by `tokenize_and_chunk`, and `n_groups` comes
    from `count_groups`. Sequences are filled contiguously from offset 0. Chunks of equal length are
    placed in id order, and null or duplicate ids are packed like any other. A length that is
    null, zero or above `capacity` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_group(group_id: int, table: pa.Table) -> pa.Table:
        bin_ids, offsets = place(table["length"].to_numpy(), capacity, SumOfSquares)
        return table.append_column(
            "sequence_id", [bin_ids + (group_id << 32)]
        ).append_column("offset", [offsets])

    output_schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return map_groups(chunks, n_groups, pack_group, output_schema)
