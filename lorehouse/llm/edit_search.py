"""Batched approximate search for passages within a small edit distance of known items.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) reads a window of words in a random
walk: each step emits the current word, and a random bit derived from the step and that word
decides whether to advance. Walks over two similar windows resynchronize soon after each edit,
so edit distance becomes Hamming distance, and a few sampled steps form an LSH key. Each colliding
window is then verified by computing the exact edit distance of the whole item.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lorehouse.llm.words import (
    WordBatch,
    make_translation_table,
    lowercase_utf8,
    positions_in_runs,
    sorted_distinct,
)

# Each item uses the widest of these windows that fits it. In wider windows, walks diverge permanently.
WINDOW_WORDS = (1, 2, 4, 8, 16, 32)
KEYS_PER_WALK = 3
STEPS_PER_KEY = 4
MAX_WALKS = 64

# Walks that start a few words apart can also synchronize, so a collision's position may be off by this many words.
_DRIFT = 8
_TRIALS = 400
_FILTER_BITS = 22
_WORD_TABLE = make_translation_table(string.whitespace + string.punctuation)


def tokenize_normalized(texts: list[bytes]) -> WordBatch:
    """Lowercase the texts and split them into words on ASCII whitespace and punctuation."""
    return WordBatch([lowercase_utf8(text) for text in texts], _WORD_TABLE)


def find_best_alignment(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the end of the first such span.

    Uses Myers's algorithm, which stores a column of the distance matrix as two bit vectors.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    all_bits = 2 ** len(pattern) - 1
    last_bit = len(pattern) - 1
    vert_pos = all_bits
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_bits
        vert_neg = diag_zero & horiz_pos << 1 & all_bits
        if distance < best[0]:
            best = distance, end
    return best


class Walk:
    """A random CGK embedding of fixed-width windows, with the steps sampled for each LSH key."""

    def __init__(self, width: int, rng: np.random.Generator):
        self._width = width
        self._coins = rng.integers(2**64, size=2 * width, dtype=np.uint64) | 1
        sample_fractions = (
            np.arange(STEPS_PER_KEY) + rng.random((KEYS_PER_WALK, 1))
        ) / STEPS_PER_KEY
        self._samples = (sample_fractions * len(self._coins)).astype(int).tolist()

    def keys(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each sample of steps, yield every window's LSH key and the word positions that those steps read."""
        cursors = starts
        last_positions = starts + (self._width - 1)
        visited = []
        for multiplier in self._coins[: max(map(max, self._samples)) + 1]:
            visited.append(cursors)
            moves = hashes.take(cursors, mode="clip")
            moves *= multiplier
            moves >>= 63
            cursors = np.add(moves.view(np.int64), cursors, out=moves.view(np.int64))
        for steps in self._samples:
            positions = [np.minimum(visited[step], last_positions) for step in steps]
            key = np.zeros(len(starts), np.uint64)
            for step, position in zip(steps, positions, strict=True):
                key += hashes.take(position)
                key *= self._coins[step]
            yield key, positions


class WindowIndex:
    """An LSH index over all windows of one width in a set of items.

    Every window of an item is indexed, so a text only needs to be probed every `stride` words.
    """

    def __init__(
        self, width: int, walks: list[Walk], hashes: np.ndarray, starts: np.ndarray
    ):
        self.width = width
        self.stride = probe_stride(width)
        self._walks = walks
        keys_and_positions = [
            pair for walk in walks for pair in walk.keys(hashes, starts)
        ]

        # Keys built from only one or two words cause many false positives. Keep them only if the window has no better key.
        n_moves = np.array(
            [
                np.count_nonzero(np.diff(positions, axis=0), axis=0)
                for _, positions in keys_and_positions
            ]
        )
        is_selective = n_moves >= np.minimum(n_moves.max(axis=0), 2)
        keys = np.array([key for key, _ in keys_and_positions])[is_selective]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = np.broadcast_to(starts, n_moves.shape)[is_selective][
            order
        ].astype(np.int32)
        self._taken = np.zeros(2**_FILTER_BITS, bool)
        self._taken[self._keys >> 64 - _FILTER_BITS] = True

    def collisions(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions of windows that share a key, as (positions in `words`, positions in the items)."""
        _, starts = words.window_starts(self.width, self.stride)
        for walk in self._walks if len(starts) else []:
            for keys, _ in walk.keys(words.hashes, starts):
                candidates = np.flatnonzero(
                    self._taken.take((keys >> 64 - _FILTER_BITS).view(np.int64))
                )
                first = np.searchsorted(self._keys, keys[candidates])
                counts = np.searchsorted(self._keys, keys[candidates], "right") - first
                yield np.repeat(starts[candidates], counts), self._starts[
                    np.repeat(first, counts) + positions_in_runs(counts)
                ]


def probe_stride(width: int) -> int:
    """Return the stride, in words, between consecutive probed windows of a text."""
    return max(width // 4, 1)


@dataclass(frozen=True)
class Tolerance:
    """Match thresholds and target recall for approximate search.

    A match may have up to `edit_rate` of the item's words inserted, deleted or replaced. Walks are
    added until synthetic copies with that many edits are found at the target `recall`. Closer matches
    have higher recall, and exact matches are always found. Items shorter than `min_item_words` are
    skipped because matching them is not evidence of copying.
    """

    edit_rate: float = 0.1
    recall: float = 0.97
    min_item_words: int = 5

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 1 and 0 < self.recall < 1 and self.min_item_words >= 1
        ):
            raise ValueError(
                "the edit rate must lie in [0, 1), the recall in (0, 1), and items need a word"
            )

    def edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `n_words` words."""
        return int(n_words * self.edit_rate + 1e-9)


class ItemIndex:
    """An approximate search index over items, with one `WindowIndex` per size class."""

    def __init__(self, items: list[bytes], tolerance: Tolerance):
        words = tokenize_normalized(items)
        rng = np.random.default_rng(0)
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._tolerance = tolerance
        widths = np.array(
            [self._width_for(n_words) for n_words in np.diff(words.bounds)], int
        )
        self._classes = [
            self._calibrated(words, width, np.flatnonzero(widths == width), rng)
            for width in WINDOW_WORDS
            if width in widths
        ]

    def find(self, texts: list[bytes]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, return the best match of every item found, as (item index, edit distance, start, end)."""
        words = tokenize_normalized(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item_idx, start, end in self._candidates(words):
            pattern = self._hashes[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            span = words.hashes[start:end].tolist()
            max_edits = self._tolerance.edits(len(pattern))
            if len(set(pattern).difference(span)) > max_edits:
                continue
            n_edits, end_in_span = find_best_alignment(pattern, span)
            if n_edits <= max_edits:
                end = start + end_in_span - int(words.bounds[text_idx])
                match = (
                    item_idx,
                    n_edits,
                    end
                    - find_best_alignment(pattern[::-1], span[:end_in_span][::-1])[1],
                    end,
                )
                best_matches[text_idx][item_idx] = min(
                    match, best_matches[text_idx].get(item_idx, match)
                )
        return [sorted(matches.values()) for matches in best_matches]

    def _width_for(self, n_words: int) -> int:
        """Return the largest width at which every match contains a probed window, or 0 if the item is too short."""
        min_match_words = (
            n_words - self._tolerance.edits(n_words)
            if n_words >= self._tolerance.min_item_words
            else 0
        )
        return max(
            (
                width
                for width in WINDOW_WORDS
                if width + probe_stride(width) - 1 <= min_match_words
            ),
            default=0,
        )

    def _calibrated(
        self,
        words: WordBatch,
        width: int,
        item_indices: np.ndarray,
        rng: np.random.Generator,
    ) -> WindowIndex:
        """Build the index for one size class, adding walks until it reaches the target recall."""
        window_items, starts = words.window_starts(width)
        starts = starts[np.isin(window_items, item_indices)]
        sampled_items = rng.choice(item_indices, _TRIALS)
        trials = WordBatch(
            [
                self._edited_copy(words, item_idx, probe_stride(width), rng)
                for item_idx in sampled_items
            ]
        )
        walks, found = [], np.zeros(_TRIALS, bool)
        while found.mean() < self._tolerance.recall:
            if len(walks) == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks reach a recall of only {found.mean():.2f}; allow fewer edits"
                )
            walks.append(Walk(width, rng))
            index = WindowIndex(width, walks, words.hashes, starts)
            found = np.zeros(_TRIALS, bool)
            for trial_positions, item_positions in index.collisions(trials):
                trial_indices = _text_indices(trials.bounds, trial_positions)
                found[
                    trial_indices[
                        sampled_items[trial_indices]
                        == _text_indices(words.bounds, item_positions)
                    ]
                ] = True
        return index

    def _edited_copy(
        self, words: WordBatch, item_idx: int, stride: int, rng: np.random.Generator
    ) -> bytes:
        """Return the item with the maximum allowed random edits, padded to a random offset within the stride."""
        edited = words.data[
            words.text_starts[item_idx] : words.text_starts[item_idx + 1]
        ].split()
        for _ in range(self._tolerance.edits(len(edited))):
            position, (n_removed, n_added) = rng.integers(len(edited)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            edited[position : position + n_removed] = [
                b"?%d" % rng.integers(2**32)
            ] * n_added
        return b" ".join([b"?"] * rng.integers(stride) + edited)

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate spans from LSH collisions as (text index, item index, start, end), merging overlaps."""
        collisions = [
            pair for index in self._classes for pair in index.collisions(words)
        ]
        if not collisions:
            return
        text_positions, item_positions = map(
            np.concatenate, zip(*collisions, strict=True)
        )
        text_indices = _text_indices(words.bounds, text_positions)
        item_indices = _text_indices(self._bounds, item_positions)
        sizes = np.diff(self._bounds)[item_indices]
        estimated_starts = text_positions - (
            item_positions - self._bounds[item_indices]
        )
        margin = np.ceil(sizes * self._tolerance.edit_rate).astype(int) + _DRIFT
        starts = np.maximum(estimated_starts - margin, words.bounds[text_indices])
        ends = np.minimum(
            estimated_starts + sizes + margin, words.bounds[text_indices + 1]
        )
        text_indices, item_indices, starts, ends = np.array(
            [text_indices, item_indices, starts, ends]
        )[:, np.lexsort([ends, starts, item_indices])]
        run_starts = (
            np.flatnonzero((np.diff(item_indices) != 0) | (starts[1:] >= ends[:-1])) + 1
        )
        for run_start, run_end in pairwise(
            sorted_distinct(np.r_[0, run_starts, len(item_indices)])
        ):
            yield int(text_indices[run_start]), int(item_indices[run_start]), int(
                starts[run_start]
            ), int(ends[run_end - 1])


def _text_indices(bounds: np.ndarray, word_positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, word_positions, "right") - 1
