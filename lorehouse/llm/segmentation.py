"""Word segmentation: split concatenated names, such as `freecasinobonus`, into their most likely words."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache

import regex

MAX_WORD_LENGTH = 24
LETTER_RUNS = r"\p{L}+"

_find_letter_runs = regex.compile(LETTER_RUNS).findall


class Segmenter:
    """Unigram word segmenter. Out-of-vocabulary words get a count of 1 and a tenfold penalty per letter."""

    def __init__(self, word_counts: Mapping[str, float]):
        self._unseen = -math.log(sum(word_counts.values()) + 1)
        self._log_chance = {
            word: math.log(count) + self._unseen for word, count in word_counts.items()
        }

    def words(self, name: str) -> list[str]:
        """Segment a name into lowercase words, treating non-letters as delimiters."""
        runs = _find_letter_runs(name.lower())
        return [
            word
            for run in runs
            for word in (self._remembered if len(run) < 64 else self._viterbi)(run)
        ]

    @cached_property
    def _remembered(self) -> Callable[[str], list[str]]:
        return lru_cache(maxsize=2**16)(self._viterbi)

    def _viterbi(self, text: str) -> list[str]:
        """Find the most likely segmentation by extending the best split of a shorter prefix by one word."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            starts = range(max(end - MAX_WORD_LENGTH, 0), end)
            best.append(
                max(
                    (best[start][0] + self._score(text[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def _score(self, word: str) -> float:
        return self._log_chance.get(word, self._unseen - len(word) * math.log(10))

    def __getstate__(self) -> dict:
        """Exclude the LRU cache from pickling; each worker builds its own."""
        return {
            name: value for name, value in vars(self).items() if name != "_remembered"
        }
