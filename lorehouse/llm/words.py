"""Word tokenization and hashing helpers for Spark columns and NumPy arrays over batches of texts."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import islice
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

Value = TypeVar("Value")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Size limit for vectorized hashing. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    spaced = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        "\t\n\v\f\r",
        null_to_empty(text),
    )
    return F.trim(
        F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(
            spaced
        )
    )


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest, enough to avoid collisions in any real corpus."""
    return F.substring(F.unhex(F.sha2(null_to_empty(text), 256)), 1, 16)


def make_translation_table(
    separators: str = string.whitespace, lower_case: bool = False
) -> bytes:
    """Build a translation table for `WordBatch` that maps separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


def lowercase_utf8(text: bytes) -> bytes:
    """Lowercase UTF-8 text, including non-ASCII characters."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit values uniformly."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within consecutive runs of the given sizes: (2, 3) gives 0 1 0 1 2."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordBatch:
    """A tokenized batch of texts with batch-wide word indices. Text `n` spans words `bounds[n]:bounds[n + 1]`."""

    def __init__(self, texts: Sequence[bytes], table: bytes = make_translation_table()):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_space = np.frombuffer(self.data, np.uint8) == ord(" ")
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = transitions[::2] + 1
        self.ends = transitions[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = uint64_view[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix_hashes(hashes ^ sizes.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix_hashes(hashes[pending] ^ chunk)
            pending = pending[sizes[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(
        self, width: int, stride: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `stride`-th window of `width` words within a text."""
        counts = np.maximum((np.diff(self.bounds) - width) // stride + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return text_indices, self.bounds[text_indices] + stride * positions_in_runs(
            counts
        )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive word hashes. The result is indexed by the n-gram's first word."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix_hashes(combined)


def factorize_segments(
    data: bytes, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode the segments of `data` between consecutive offsets, returning (distinct segments, indices)."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return (
        pieces.dictionary.to_numpy(zero_copy_only=False).tolist(),
        pieces.indices.to_numpy(),
    )


class BoundedCache(Generic[Value]):
    """Memoize a batch function over byte strings, caching a bounded number of results for short inputs."""

    MOST_PIECES = 400_000
    LONGEST_PIECE = 64

    def __init__(self, compute: Callable[[list[bytes]], Sequence[Value]]):
        self._compute = compute
        self._known: dict[bytes, Value] = {}

    def __call__(self, pieces: list[bytes]) -> list[Value]:
        cached = list(map(self._known.get, pieces))
        misses = [
            piece for piece, value in zip(pieces, cached, strict=True) if value is None
        ]
        computed = self._compute(misses) if misses else []
        cacheable = (
            pair
            for pair in zip(misses, computed, strict=True)
            if len(pair[0]) <= self.LONGEST_PIECE
        )
        self._known.update(islice(cacheable, self.MOST_PIECES - len(self._known)))
        computed_iter = iter(computed)
        return [next(computed_iter) if value is None else value for value in cached]
