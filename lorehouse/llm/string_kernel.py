"""The subsequence string kernel (Lodhi et al., 2002), and a support vector machine on its Nystrom features.

Word similarity is based on shared three-character subsequences, with a decay penalty for each skipped
character. This keeps `idxiot` close to `idiot` even though they share few contiguous n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

GAP_DECAY = 0.7
MAX_SKIPPED_CHARS = 2

_STEPS = [
    (middle, last)
    for last in range(2, MAX_SKIPPED_CHARS + 3)
    for middle in range(1, last)
]
_FEATURE_BITS = 22
_WORD_BATCH_SIZE = 512
_CACHE_BLOCK_WORDS = 8


class LandmarkKernel:
    """String kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the kernel matrix in row blocks, as (word indices, kernel values for every landmark)."""
        row_lookup, profiles = self._profiles
        for indices, features, weights in _hash_subsequences(words):
            products = [
                weights
                @ profiles.take(row_lookup.take(block.T), axis=0).reshape(
                    len(weights), -1
                )
                for block in np.split(
                    features,
                    range(_CACHE_BLOCK_WORDS, len(features), _CACHE_BLOCK_WORDS),
                )
            ]
            cosines = (
                np.concatenate(products).reshape(len(indices), -1)
                / _vector_norms(features, weights)[:, None]
            )
            # Cube the similarities so that a sentence's many weak matches contribute little to its score.
            yield indices, cosines * cosines * cosines

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for indices, block in self.blocks(words):
            values[indices] = block
        return values

    def nystrom_map(self) -> np.ndarray:
        """Return the projection from rows of `matrix` to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    @cached_property
    def _profiles(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash-to-row lookup and the subsequence-by-landmark weight matrix. Row 0 is for unseen subsequences."""
        batches = list(_hash_subsequences(self.landmarks))
        row_lookup = np.zeros(2**_FEATURE_BITS, np.int32)
        for _, features, _ in batches:
            row_lookup[features] = 1
        row_lookup[row_lookup > 0] = np.arange(1, row_lookup.sum() + 1)
        profiles = np.zeros((row_lookup.max() + 1, len(self.landmarks)), np.float32)
        for indices, features, weights in batches:
            np.add.at(
                profiles,
                (row_lookup[features], indices[:, None]),
                weights / _vector_norms(features, weights)[:, None],
            )
        return row_lookup, profiles


def _hash_subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence hashes per word, column weights) for each batch of equal-length words.

    Words are padded with a space on each side so that subsequences capture word boundaries.
    """
    by_length = defaultdict(list)
    for index, word in enumerate(words):
        by_length[len(word)].append(index)
    by_length.pop(0, None)
    for length, all_indices in by_length.items():
        positions = np.array(
            [
                (i, i + middle, i + last)
                for middle, last in _STEPS
                for i in range(length + 2 - last)
            ]
        )
        weights = (GAP_DECAY ** (positions[:, 2] - positions[:, 0] - 2)).astype(
            np.float32
        )
        for start in range(0, len(all_indices), _WORD_BATCH_SIZE):
            indices = all_indices[start : start + _WORD_BATCH_SIZE]
            padded = f" {'  '.join([words[index] for index in indices])} ".encode(
                "utf-32-le"
            )
            code_points = np.frombuffer(padded, "<u4").reshape(len(indices), length + 2)
            features = np.zeros((len(indices), len(positions)), np.uint32)
            for column in positions.T:
                features ^= code_points.take(column, axis=1)
                features *= 0x9E3779B1
            yield np.array(indices), features >> 32 - _FEATURE_BITS, weights


def _vector_norms(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing the weights of duplicate subsequences first."""
    unique_weights, weight_ids = np.unique(weights, return_inverse=True)
    sorted_keys = np.sort(features << 4 | weight_ids.astype(np.uint32), axis=1)
    is_group_start = np.ones(sorted_keys.shape, bool)
    is_group_start[:, 1:] = sorted_keys[:, 1:] ^ sorted_keys[:, :-1] > 15
    group_sums = np.add.reduceat(
        unique_weights.take(sorted_keys.ravel() & 15), np.flatnonzero(is_group_start)
    )
    return np.sqrt(
        np.add.reduceat(
            group_sums**2, np.append(0, np.cumsum(is_group_start.sum(axis=1))[:-1])
        )
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss using Newton's method, and return its weights and bias.

    Each iteration solves a least-squares problem over the active set (examples inside the margin), until convergence.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    labels = np.where(is_positive, 1.0, -1.0)

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (design_matrix @ weights), 0) ** 2
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        active = labels * (design_matrix @ weights) < 1
        weighted = design_matrix[active].T * costs[active]
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + weighted @ design_matrix[active],
                weighted @ labels[active],
            )
            - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(candidate) > loss(weights) * (1 - 1e-6):
            return weights[:-1], float(weights[-1])
        weights = candidate
