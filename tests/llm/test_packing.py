"""Test bin-packing rules against brute force, and check that packed sequences and token files round-trip exactly."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lorehouse.llm import queries
from lorehouse.llm.packing import (
    BestFit,
    SumOfSquares,
    count_groups,
    pack_sequences,
    place,
)
from lorehouse.llm.tables import read_table
from lorehouse.llm.token_files import TokenShard, read_sequences, write_token_shards
from lorehouse.llm.tokens import tokenize_and_chunk
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, text_of

ROWS = [
    *[
        (doc_id, text_of(generate_words(doc_id, doc_id * 7 % 90)))
        for doc_id in range(60)
    ],
    (60, text_of(generate_words("long", 9000))),
    *EDGE_CASE_ROWS,
]
ROWS += [(61, " the" * 63), (62, " the" * 64), (63, " the" * 127)]


def squares_after(gaps: list[int], chosen: int, length: int) -> int:
    gap_counts = Counter(gaps) - Counter([chosen]) + Counter([chosen - length])
    return sum(n_bins**2 for gap, n_bins in gap_counts.items() if gap)


@pytest.mark.parametrize(
    ("rule", "cost"), [(SumOfSquares, squares_after), (BestFit, lambda *_: 0)]
)
@pytest.mark.parametrize("capacity", [1, 16, 21])
def test_bin_selection_matches_brute_force(rule, cost, capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 400)
    gaps: dict[int, int] = {}
    for length, bin_id, offset in zip(
        lengths, *place(lengths, capacity, rule), strict=True
    ):
        candidates = [
            (cost(list(gaps.values()), gap, length), gap)
            for gap in set(gaps.values())
            if gap >= length
        ]
        assert (
            gaps.get(bin_id, capacity)
            == capacity - offset
            == min(candidates, default=(0, capacity))[1]
        )
        gaps[bin_id] = capacity - offset - length


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place(np.array([9]), 8, BestFit)


def assert_contiguous_and_compact(
    placements: list[tuple[object, int, int]], capacity: int, spare: int
) -> None:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= math.ceil(sum(sequence_lengths.values()) / capacity) + spare
    )


def test_packed_chunks_preserve_all_document_tokens(spark, vocabulary, library_ids):
    docs_df = documents(spark, ROWS)
    chunks_df = tokenize_and_chunk(
        docs_df, vocabulary, 64, end_id=0, short_piece_first=True
    )
    n_groups = count_groups(docs_df, group_bytes=30_000)
    packed = pack_sequences(chunks_df, 64, n_groups).collect()

    expected = Counter()
    for doc_id, text in ROWS:
        token_ids = [*library_ids(text), 0]
        spans = [
            (max(end - 64, 0), end) for end in reversed(range(len(token_ids), 0, -64))
        ]
        expected.update(
            (doc_id, chunk_index, start, tuple(token_ids[start:end]))
            for chunk_index, (start, end) in enumerate(spans)
        )
    assert (
        Counter(
            (r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4")))
            for r in packed
        )
        == expected
    )
    assert n_groups > 1
    assert_contiguous_and_compact(
        [(row.sequence_id, row.offset, row.length) for row in packed],
        64,
        spare=2 * n_groups,
    )


def test_sample_corpus_packing_is_near_optimal(spark, small_dir, library_ids):
    packed = queries.packed_sequences(spark, small_dir).collect()
    docs = read_table(spark, small_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*library_ids(row.text), 0], "<u4") for row in docs
    }
    assert sum(row.length for row in packed) == sum(map(len, tokens_by_doc.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in packed
    )
    assert_contiguous_and_compact(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048, spare=1
    )


def test_token_shards_round_trip_all_documents(
    spark, vocabulary, library_ids, tmp_path
):
    output_dir = str(tmp_path / "with blank")
    index = write_token_shards(
        documents(spark, ROWS), output_dir, vocabulary, 50256, 64, group_bytes=30_000
    ).collect()
    shards = {
        shard_id: TokenShard.load(output_dir, shard_id)
        for shard_id in {chunk.shard for chunk in index}
    }

    def read_token_ids(chunk) -> tuple:
        return tuple(
            shards[chunk.shard].input_ids[
                chunk.row, chunk.offset : chunk.offset + chunk.length
            ]
        )

    tokenized_docs = [(doc_id, [*library_ids(text), 50256]) for doc_id, text in ROWS]
    expected = Counter(
        (doc_id, start, tuple(token_ids[start : start + 64]))
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 64)
    )
    assert (
        Counter((chunk.doc_id, chunk.start, read_token_ids(chunk)) for chunk in index)
        == expected
    )
    assert_contiguous_and_compact(
        [((c.shard, c.row), c.offset, c.length) for c in index],
        64,
        spare=2 * len(shards),
    )
    assert (
        np.load(f"{output_dir}/000000.input_ids.npy", mmap_mode="r").dtype == np.uint16
    )

    sequences = read_sequences(spark, output_dir).collect()
    assert len(sequences) == sum(len(shard.input_ids) for shard in shards.values())
    for sequence in sequences:
        chunks = sorted(
            (c for c in index if (c.shard, c.row) == sequence[:2]),
            key=lambda chunk: chunk.offset,
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in chunks]
        assert (
            sequence.cu_seqlens[:-1]
            == sequence.position_resets
            == [chunk.offset for chunk in chunks]
        )
        assert np.frombuffer(sequence.input_ids, "<u2").tolist() == [
            token_id for c in chunks for token_id in read_token_ids(c)
        ]
        positions = [position for chunk in chunks for position in range(chunk.length)]
        assert shards[sequence.shard].position_ids(sequence.row).tolist() == positions

    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), output_dir, vocabulary, 50256)
