"""Load a byte-level BPE vocabulary, tokenize documents and split them into pieces of bounded length."""

from __future__ import annotations

import json
import os
import string
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lorehouse.llm.steps import make_text_udf
from lorehouse.llm.words import BoundedCache, factorize_segments
from lorehouse.sources.files import read_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct chunk is looked up once per batch, so larger batches are more efficient.
TOKEN_BATCH_BYTES = 2 * 2**20

# Pre-tokenization of apostrophes and whitespace depends on what follows, so never split within three
# bytes after an apostrophe or after a UTF-8 lead byte that can start non-ASCII whitespace.
_CONTEXT_LEADS = b"'\xc2\xe1\xe2\xe3"
_CONTEXT_BYTES = 3
_FREE, _BOUND, _NEEDS_CONTEXT = range(3)

# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

_CHUNKS_PER_CALL = 4096


class Vocabulary:
    """A `tokenizers` definition for plain byte-level BPE. Other tokenizer configurations are rejected."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        if not _is_plain_byte_level_bpe(spec):
            raise ValueError(
                "expected a byte-level BPE tokenizer without normalizer, prefix space or word marks"
            )
        self.added_tokens = [token["content"] for token in spec["added_tokens"]]
        self.size = (
            max(
                [
                    *spec["model"]["vocab"].values(),
                    *(token["id"] for token in spec["added_tokens"]),
                ]
            )
            + 1
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load from a local file or any URL Spark can read. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
        path = str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        return cls(
            read_text(spark, path)
            if "://" in path
            else Path(path).read_text(encoding="utf-8")
        )

    def chunks(self, texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Split texts at boundaries that no token can span, so each chunk can be tokenized independently.

        Returns the distinct chunks, each chunk's index into that list, and the bounds of each text's chunks.
        """
        data = b"".join([b" ", *texts, b" "])
        text_starts = np.cumsum([1, *map(len, texts)])
        boundary_types = self._gap_kinds[
            np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
        ]
        is_split = np.concatenate(
            [[False], boundary_types == _FREE, np.zeros(_CONTEXT_BYTES, bool)]
        )
        is_split[
            np.add.outer(
                np.flatnonzero(boundary_types == _NEEDS_CONTEXT),
                np.arange(1, _CONTEXT_BYTES + 1),
            )
        ] = False
        is_split[text_starts] = True
        split_offsets = np.flatnonzero(is_split)
        return *factorize_segments(data, split_offsets), np.searchsorted(
            split_offsets, text_starts
        )

    @cached_property
    def _gap_kinds(self) -> np.ndarray:
        """Lookup table indicating whether text can be split between each pair of bytes."""
        vocab = json.loads(self.definition)["model"]["vocab"]
        tokens = [
            [_CHAR_TO_BYTE[char] for char in token]
            for token in vocab
            if token not in self.added_tokens
        ]
        token_byte_pairs = {
            pair
            for token in [*tokens, *map(str.encode, self.added_tokens)]
            for pair in pairwise(token)
        }
        boundary_types = np.full((256, 256), _FREE, np.uint8)
        for pair in token_byte_pairs:
            boundary_types[pair] = _BOUND
        boundary_types[:, 0x80:0xC0] = boundary_types[:, ord("'")] = boundary_types[
            list(string.whitespace.encode())
        ] = _BOUND
        boundary_types[list(_CONTEXT_LEADS)] = _NEEDS_CONTEXT
        return boundary_types.ravel()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's token IDs, matching the `tokenizers` output with `add_special_tokens=False`."""
        unique_chunks, chunk_indices, bounds = self.chunks(texts)
        encoded = pa.array(self._chunk_ids(unique_chunks), pa.large_binary()).take(
            chunk_indices
        )
        _, offsets, data = encoded.buffers()
        token_offsets = (
            np.frombuffer(offsets, np.int64, len(chunk_indices) + 1)[bounds] // 4
        )
        return np.split(
            np.frombuffer(data, np.uint32, token_offsets[-1]), token_offsets[1:-1]
        )

    @cached_property
    def _chunk_ids(self) -> BoundedCache[bytes]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_chunks(chunks: list[bytes]) -> list[bytes]:
            texts = [chunk.decode(errors="replace") for chunk in chunks]
            batches = (
                texts[start : start + _CHUNKS_PER_CALL]
                for start in range(0, len(texts), _CHUNKS_PER_CALL)
            )
            encodings = (
                encoding
                for batch in batches
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )
            return [array("I", encoding.ids).tobytes() for encoding in encodings]

        return BoundedCache(encode_chunks)

    def __reduce__(self):
        """Pickle only the definition; each worker builds its own tokenizer and cache."""
        return Vocabulary, (self.definition,)


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in spec["added_tokens"]),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int,
    end_id: int,
    short_piece_first: bool = False,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into the fewest pieces of at most `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`,
    packed with the NumPy dtype `id_type`. Only the last piece may be short, or the first if
    `short_piece_first` is set. An empty or null text yields just `end_id`. Rows are not deduplicated.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for at least one id")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def split_into_pieces(ids: np.ndarray) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(ids, end_id).astype(id_type)
        first_split = (
            (len(ids) - 1) % max_length + 1 if short_piece_first else max_length
        )
        spans = pairwise([0, *range(first_split, len(ids), max_length), len(ids)])
        return [
            (piece, start, end - start, ids[start:end].tobytes())
            for piece, (start, end) in enumerate(spans)
        ]

    tokenize_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [
            split_into_pieces(ids) for ids in broadcast_vocabulary.value.encode(texts)
        ],
        "array<struct<piece int, start bigint, length bigint, ids binary>>",
        TOKEN_BATCH_BYTES,
    )
    return docs.select("doc_id", F.inline(tokenize_udf("text")))
