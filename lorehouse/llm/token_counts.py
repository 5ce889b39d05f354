"""Count byte-pair encoding (BPE) tokens without materializing token IDs.

Each word starts as a linked list of bytes, with all mergeable adjacent pairs in a min-heap. The
lowest-ranked pair is merged until none remain, and the token count is the number of bytes minus the
number of merges. This takes O(n log n) time, so even a million-character word needs no truncation.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lorehouse.llm.steps import make_text_udf
from lorehouse.llm.tokens import TOKEN_BATCH_BYTES, Vocabulary
from lorehouse.llm.words import BoundedCache

MergeRanks = dict[tuple[str, str], int]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, matching the `tokenizers` count for the full text without adding special tokens.

    Empty and null texts have zero tokens, and a special token that appears in the text counts as one.
    Rows are processed independently, without a shuffle.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary)
    )
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_counter.value.count(texts),
        "bigint",
        TOKEN_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", count_udf("text"))


def merged_length(word: str, ranks: MergeRanks) -> int:
    """Return the number of symbols in `word` (one character per byte) after applying all BPE merges."""
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list. Symbols consumed by a merge also become None.
    symbols, n_symbols = [*word, None], len(word)
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    while heap:
        rank, pos = heappop(heap)
        right_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[right_pos])) != rank:
            continue
        symbols[pos] = merged = symbols[pos] + symbols[right_pos]
        symbols[right_pos] = None
        before, after = prev_pos[pos], next_pos[right_pos]
        next_pos[pos], prev_pos[after] = after, pos
        n_symbols -= 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, pos))
    return n_symbols


class TokenCounter:
    """Counts tokens in batches of texts, running BPE once per distinct chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text."""
        unique_chunks, chunk_indices, bounds = self._vocabulary.chunks(texts)
        counts = np.array(self._chunk_counts(unique_chunks), np.int64)
        return np.diff(np.append(0, np.cumsum(counts[chunk_indices]))[bounds])

    @cached_property
    def _chunk_counts(self) -> BoundedCache[int]:
        merges = json.loads(self._vocabulary.definition)["model"]["merges"]
        ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }
        longest_first = sorted(self._vocabulary.added_tokens, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_chunk_tokens(chunk: bytes) -> int:
            parts = split_on_added_tokens(chunk.decode(errors="replace"))
            token_counts = [
                merged_length(word, ranks)
                for part in parts
                for word, _ in pre_tokenize(part)
            ]
            return sum(token_counts) + len(parts) - 1

        return BoundedCache(
            lambda chunks: [count_chunk_tokens(chunk) for chunk in chunks]
        )
