"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "seed",
        "start",
        "end",
        "left",
        "count",
        "size",
        "node",
        "root",
        "leader",
        "set_key",
        "signature",
    ),
    *(
        "words",
        "rare",
        "length",
        "piece",
        "ids",
        "matches",
        "score",
        "toxic",
        "n_words",
        "N_TOKENS",
        "kept",
        "a.b",
    ),
)

# Null, empty and whitespace-only texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (None, "a row without an id"),
    (None, None),
    (903, "one id for"),
    (903, "two different texts"),
    (904, "the very same row twice"),
    (904, "the very same row twice"),
    (-5, "Žofie\u00a0星 🚀 \x00 <|endoftext|>"),
]


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate a seeded random mix of a few frequent stopwords and many rare words."""
    rng = random.Random(str(seed))
    syllables = ["ba", "ne", "ri", "lo", "tu", "ka", "mé", "sh", "on", "ve", "da", "pi"]
    return [
        (
            rng.choice(["the", "the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def text_of(*parts: Iterable[str]) -> str:
    """Join word lists into a single space-separated string."""
    return " ".join(word for part in parts for word in part)


def edited(words: list[str], n_edits: int, seed: object) -> list[str]:
    """Return a copy of `words` with `n_edits` random insertions, deletions or substitutions."""
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_removed] = [
            f"new{rng.randrange(10**9)}"
        ] * n_added
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs_df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )
