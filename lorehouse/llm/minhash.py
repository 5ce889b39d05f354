"""Batched shingling, MinHash signatures and chosen-path branching and comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lorehouse.llm.words import (
    WordBatch,
    make_translation_table,
    positions_in_runs,
    hash_ngrams,
    mix_hashes,
    sorted_distinct,
)

SIGNATURE_TOKENS = 128
LEVELS_PER_PASS = 3

# False negative rate of the signature filter: the probability that a pair at the threshold skips exact comparison.
SKETCH_MISS_RATE = 1e-7

_LOWER_CASE = make_translation_table(lower_case=True)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ChosenPath:
    """Parameters and batch operations for chosen-path near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is
    at least `threshold`. Enough trees are used that a pair at the threshold shares a node with probability
    `recall` even at `max_depth`. Outside huge clusters, pairs are compared after three levels and are
    rarely missed. Nodes with at most `leaf_size` sets are compared exhaustively.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.995
    leaf_size: int = 1024
    max_depth: int = 48

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if self.shingle_words < 1 or self.leaf_size < 2 or self.max_depth < 1:
            raise ValueError("shingles need a word, leaves two sets and trees a level")

    def fan_out(self, level: int) -> float:
        """Return the mean number of tokens that a node at `level` branches on.

        At 1 / threshold, a pair at the threshold shares one child on average. That branching process
        eventually dies out, so deeper levels, which only large clusters reach, use a slightly higher fan-out.
        """
        return (1 if level < LEVELS_PER_PASS else 1 + 1 / level) / self.threshold

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        collision_prob = 1.0
        for level in reversed(range(self.max_depth)):
            n_children, extra_child_prob = divmod(self.fan_out(level), 1)
            per_child_prob = self.threshold * collision_prob
            collision_prob = 1 - (1 - per_child_prob) ** n_children * (
                1 - extra_child_prob * per_child_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))
            if collision_prob < 1
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature tokens for a candidate pair, given `SKETCH_MISS_RATE`."""
        n_tokens = SIGNATURE_TOKENS
        match_prob = self.threshold
        binomial_pmf = (
            math.comb(n_tokens, n) * match_prob**n * (1 - match_prob) ** (n_tokens - n)
            for n in range(n_tokens + 1)
        )
        return sum(
            cumulative_prob <= SKETCH_MISS_RATE
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = WordBatch(texts, _LOWER_CASE)
        width = self.shingle_words
        shingles = hash_ngrams(words.hashes, width)
        return [
            (
                sorted_distinct(shingles[start : end - width + 1])
                if end - start >= width
                else hash_ngrams(words.hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def sketch(self, texts: list[bytes], level: int) -> list[tuple[bytes, int, bytes]]:
        """Return each text's shingle set digest, shingle count, and MinHash signature for branching from `level`."""
        seeds = np.arange(SIGNATURE_TOKENS, dtype=np.uint64) + (
            level * SIGNATURE_TOKENS + 1
        )
        multipliers = (mix_hashes(seeds).astype(np.uint32) | 1)[:, None]
        sketches = []
        for shingles in self.shingle_sets(texts):
            min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
            shingles32 = shingles.astype(np.uint32) | 1
            for start in range(0, len(shingles32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    min_hashes,
                    (multipliers * shingles32[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=min_hashes,
                )
            sketches.append(
                (
                    xxhash.xxh3_128_digest(shingles),
                    len(shingles),
                    (min_hashes >> 1).astype("<u2").tobytes(),
                )
            )
        return sketches

    def branch(
        self, signatures: pa.Array, nodes: pa.ListArray, level: int
    ) -> pa.ListArray:
        """Return the nodes that each set reaches `LEVELS_PER_PASS` levels below its current `nodes`.

        A node id is the hash of its path. That hash selects the token positions, so all members branch on the same ones.
        """
        tokens = _token_matrix(signatures)
        paths = nodes.flatten().to_numpy().view(np.uint64)
        set_indices = np.repeat(np.arange(len(nodes)), nodes.value_lengths().to_numpy())
        for depth in range(level, level + LEVELS_PER_PASS):
            counts = (self.fan_out(depth) + mix_hashes(~paths) / 2.0**64).astype(
                np.int64
            )
            set_indices = np.repeat(set_indices, counts)
            branch_hashes = mix_hashes(
                np.repeat(mix_hashes(paths + 1), counts)
                + positions_in_runs(counts).view(np.uint64)
            )
            paths = mix_hashes(
                branch_hashes ^ tokens[set_indices, branch_hashes % SIGNATURE_TOKENS]
            )
        return pa.ListArray.from_arrays(
            np.searchsorted(set_indices, np.arange(len(nodes) + 1)),
            paths.view(np.int64),
        )

    def has_likely_partner(self, leaves: pa.ListArray) -> pa.ListArray:
        """Flag each signature that matches another in its leaf on at least `least_agreement` tokens."""
        tokens = _token_matrix(leaves.flatten())
        sizes = leaves.value_lengths().to_numpy()
        min_matches = self.least_agreement
        positions = positions_in_runs(sizes)
        leaf_sizes = np.repeat(sizes, sizes)
        is_candidate = np.zeros(len(tokens), bool)
        pending = np.arange(len(tokens))
        step = 1
        while len(
            pending := pending[~is_candidate[pending] & (leaf_sizes[pending] > step)]
        ):
            others = (
                pending
                - positions[pending]
                + (positions[pending] + step) % leaf_sizes[pending]
            )
            is_similar = (tokens[pending] == tokens[others]).sum(
                axis=1, dtype=np.uint8
            ) >= min_matches
            is_candidate[pending[is_similar]] = is_candidate[others[is_similar]] = True
            step += 1
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), is_candidate)

    def link_exactly(self, groups: pa.ListArray) -> pa.ListArray:
        """Cluster each group by exact Jaccard similarity, and return the lowest index in each text's component."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        roots = []
        for group in groups:
            sets = self.shingle_sets(group.values.cast(pa.large_binary()).to_pylist())
            sizes = np.array([len(shingles) for shingles in sets])
            intersections = _intersection_sizes(sets)
            intersections *= ratio.denominator + ratio.numerator
            roots.append(
                _component_roots(
                    intersections >= ratio.numerator * np.add.outer(sizes, sizes)
                )
            )
        return pa.array(roots, pa.list_(pa.int32()))


def _token_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        -1, SIGNATURE_TOKENS
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each pair of different sets, using a matrix product over shared shingles only."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    shingles = shingles[order]
    is_run_start = np.r_[True, shingles[1:] != shingles[:-1], True]
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        low, high = np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_indices[low:high], columns[low:high] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1, np.int32)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
