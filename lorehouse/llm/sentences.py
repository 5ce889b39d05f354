"""Split batches of texts into sentences of normalized words, rejoining words spelled out letter by letter."""

from __future__ import annotations

import re
import string
import unicodedata
from itertools import pairwise

import numpy as np
import regex

from lorehouse.llm.words import (
    WordBatch,
    make_translation_table,
    factorize_segments,
    lowercase_utf8,
    positions_in_runs,
    sorted_distinct,
)

# Longer sentences and words are split into chunks of these sizes, so surrounding text cannot dilute a signal.
SENTENCE_WORDS = 24
WORD_BYTES = 48

# Word delimiters. All other ASCII punctuation is dropped, as in `i.d.i.o.t` or `stu-pid`.
_SEPARATORS = ' \t\v\f\r,;:/\\"()[]{}<>'
_DROPPED_PUNCTUATION = bytes(
    byte for byte in string.punctuation.encode() if chr(byte) not in _SEPARATORS
)
_BYTE_TABLE = make_translation_table(_SEPARATORS)

# Obfuscation within a word: invisible or decorative filler characters, leetspeak digits, repeated letters.
_NON_ALPHANUMERIC = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")


class Sentences:
    """The sentences of a batch of texts, each as a set of words. `vocabulary` lists the batch's distinct words."""

    def __init__(self, texts: list[bytes]):
        words = WordBatch(
            [_insert_sentence_breaks(lowercase_utf8(text)) for text in texts],
            _BYTE_TABLE,
        )
        lead_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
        sizes = words.ends - words.starts

        # Merge consecutive single letters into one word, as in `i d i o t`.
        is_single_char = (sizes == 1 + (lead_bytes >= 0xC0)) & (lead_bytes != ord("\n"))
        offsets = np.append(
            words.starts[~(is_single_char & np.roll(is_single_char, 1))],
            len(words.data),
        )
        if (n_chunks := -(-np.diff(offsets) // WORD_BYTES)).max(initial=1) > 1:
            offsets = np.append(
                np.repeat(offsets[:-1], n_chunks)
                + WORD_BYTES * positions_in_runs(n_chunks),
                offsets[-1],
            )
        self.vocabulary, word_ids = factorize_segments(words.data, offsets)

        breaks = np.flatnonzero(
            np.frombuffer(words.data, np.uint8)[offsets[:-1]] == ord("\n")
        )
        sentence_ids = (
            np.cumsum(
                positions_in_runs(np.diff(breaks, append=len(word_ids)))
                % SENTENCE_WORDS
                == 0
            )
            - 1
        )
        packed_pairs = sorted_distinct(sentence_ids << 32 | word_ids)
        self._sentence = packed_pairs >> 32
        self._word = packed_pairs & 0xFFFFFFFF
        self._bounds = np.append(
            sentence_ids[np.searchsorted(offsets, words.text_starts[:-1])],
            sentence_ids[-1:] + 1,
        )

    def leading(self, word_scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of the top `k` sentences by summed word score, with one row per text.

        Texts with fewer than `k` sentences are padded with a score of 0 and the id of their first sentence.
        """
        scores = np.bincount(self._sentence, word_scores[self._word])
        first_ids = self._bounds[:-1, None]
        ranked = np.lexsort(
            [-scores, np.repeat(np.arange(len(first_ids)), np.diff(self._bounds))]
        )
        indices = first_ids + np.arange(k)
        in_bounds = indices < self._bounds[1:, None]
        top_ids = ranked.take(indices, mode="clip")
        return np.where(in_bounds, scores[top_ids], 0), np.where(
            in_bounds, top_ids, first_ids
        )

    def spelled(self, sentence_id: int, word_scores: np.ndarray) -> tuple[str, ...]:
        """Return a sentence's normalized words in descending order of score."""
        word_ids = self._word[
            slice(*self._sentence.searchsorted([sentence_id, sentence_id + 1]))
        ]
        return tuple(
            normalize_word(self.vocabulary[i])
            for i in word_ids[np.argsort(-word_scores[word_ids], kind="stable")]
        )

    def words_by_text(self) -> list[np.ndarray]:
        """Return the distinct word ids of each text."""
        spans = pairwise(np.searchsorted(self._sentence, self._bounds))
        return [sorted_distinct(self._word[start:end]) for start, end in spans]


def normalize_word(word: bytes) -> str:
    """Decode and deobfuscate a vocabulary entry. A sentence break becomes an empty string.

    `1d10t`, `idiooot` and `i·d·i·o·t` all normalize to `idiot`. Numbers keep their digits, and emoji are preserved.
    """
    normalized = unicodedata.normalize(
        "NFKC", word.translate(None, b" \n").decode(errors="ignore")
    ).lower()
    if not normalized.isalpha() and any(map(str.isalpha, normalized)):
        normalized = _NON_ALPHANUMERIC.sub("", normalized).translate(_LEETSPEAK_TABLE)
    return _REPEATED_CHARS.sub(r"\1", normalized)


def _insert_sentence_breaks(text: bytes) -> bytes:
    """Insert a standalone newline token before each sentence and drop non-delimiter punctuation."""
    for terminator in (b"\n", b". ", b"! ", b"? "):
        text = text.replace(terminator, b" \n ")
    return b"\n " + text.translate(None, _DROPPED_PUNCTUATION)
