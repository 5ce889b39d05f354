"""Classify pages by URL using allow/block rules, falling back to a word-based model if no rule matches.

Unwanted sites tend to have descriptive names made of concatenated words. Hosts and paths are
therefore segmented into words, which are scored by a multinomial naive Bayes model.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.segmentation import LETTER_RUNS, MAX_WORD_LENGTH, Segmenter
from lorehouse.llm.steps import make_arrow_udf, arrow_type, with_struct_fields
from lorehouse.llm.words import null_to_empty

# Keywords that flag a hostname as unwanted: gambling, adult content, drug spam, advertising and fraud.
UNWANTED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("keygen", "malware", "phishing", "spam", "warez"),
)

# Feature hashing puts a fixed upper bound on the model size.
NUM_FEATURES = 2**18


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks a host and its subdomains for paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks; it cannot {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.net/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Models the log odds that a URL is unwanted, with a prior and a weight for each feature seen in training."""

    segmenter: Segmenter
    prior: float
    weights: Mapping[int, float]

    def judge(self, host: str, path: str) -> tuple[list[str], float]:
        """Return the words in the host and the probability that the URL is unwanted."""
        host_words = self.segmenter.words(host)
        features = _hash_features(host_words, self.segmenter.words(path))
        log_odds = self.prior + sum(
            self.weights.get(feature, 0.0) for feature in features
        )
        return host_words, (1 + math.tanh(log_odds / 2)) / 2


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to a `/`, `?` or `#`. Empty if there is no `://`."""
    host = F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def fit_segmenter(
    texts: DataFrame,
    required_words: Iterable[str] = UNWANTED_WORDS,
    max_words: int = 100_000,
) -> Segmenter:
    """Fit a segmenter on the `max_words` most frequent words in `text`, plus `required_words`.

    Required words get a minimum frequency of 1 in 10,000 so that segmentation keeps them intact.
    """
    words = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUNS), 0)).alias("word")
    )
    cased_counts = (
        words.groupBy("word").count().filter(F.length("word") <= MAX_WORD_LENGTH)
    )
    lowercase_counts = cased_counts.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    # Repartition so each task's top words are merged on an executor and the driver collects only the result.
    counts = Counter(
        dict(
            lowercase_counts.orderBy(F.desc("count"), "word")
            .limit(max_words)
            .repartition(1)
            .collect()
        )
    )
    return Segmenter(
        counts | Counter(dict.fromkeys(required_words, counts.total() // 10_000 + 1))
    )


def label_by_keywords(
    pages: DataFrame, segmenter: Segmenter, keywords: Collection[str] = UNWANTED_WORDS
) -> DataFrame:
    """Add `unwanted`, a weak label for unlabelled sites that is true if any word in the host is a keyword.

    A model fitted on these labels also learns words that co-occur with the keywords.
    """
    broadcast_segmenter, keywords = pages.sparkSession.sparkContext.broadcast(
        segmenter
    ), frozenset(keywords)

    def has_keyword(hosts: pa.Array) -> pa.Array:
        return pa.array(
            [
                not keywords.isdisjoint(broadcast_segmenter.value.words(host))
                for host in _decode_strings(hosts)
            ],
            pa.bool_(),
        )

    return pages.withColumn(
        "unwanted",
        make_arrow_udf(pages.sparkSession, has_keyword, "boolean")(extract_host("url")),
    )


def fit_url_model(
    examples: DataFrame, segmenter: Segmenter, smoothing: float = 0.1
) -> UrlModel:
    """Fit a naive Bayes model on the word counts of `examples` (`url`, `unwanted`), ignoring unlabelled rows.

    If either class is missing, the model has no weights. With no examples at all, it allows every URL.
    """
    broadcast_segmenter = examples.sparkSession.sparkContext.broadcast(segmenter)

    def extract_features(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        segment = broadcast_segmenter.value.words
        urls = zip(_decode_strings(hosts), _decode_strings(paths), strict=True)
        return pa.array(
            [
                [None, *_hash_features(segment(host), segment(path))]
                for host, path in urls
            ],
            pa.list_(pa.int32()),
        )

    # Each example emits one null feature, so the same aggregation also counts the examples per class.
    features = make_arrow_udf(examples.sparkSession, extract_features, "array<int>")(
        extract_host("url"), path_of("url")
    )
    exploded = examples.filter(F.isnotnull("unwanted")).select(
        "unwanted", F.explode(features).alias("feature")
    )
    count_rows = (
        exploded.groupBy("feature")
        .agg(F.count_if("unwanted"), F.count_if(~F.col("unwanted")))
        .collect()
    )
    counts = {
        feature: (positive + smoothing, negative + smoothing)
        for feature, positive, negative in count_rows
    }
    n_positive, n_negative = counts.pop(None, (smoothing, smoothing))
    if smoothing in (n_positive, n_negative):
        return UrlModel(segmenter, math.log(n_positive / n_negative), {})
    total_positive, total_negative = map(math.fsum, zip(*counts.values(), strict=True))
    weights = {
        feature: math.log(positive / total_positive * total_negative / negative)
        for feature, (positive, negative) in counts.items()
    }
    return UrlModel(segmenter, math.log(n_positive / n_negative), weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `host_words`, the model's `score`, the matching `rule` and the `verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, URLs that
    score above `threshold` are blocked. A null URL, or one without `://`, has an empty host and path
    and is scored with the model's prior. Rows are classified independently, without a shuffle.
    """
    rules_by_host: dict[str, list[UrlRule]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host.lower(), []).append(rule)
    max_host_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    broadcast_state = pages.sparkSession.sparkContext.broadcast((model, rules_by_host))

    def classify_url(host: str, path: str) -> tuple:
        model, rules_by_host = broadcast_state.value
        host_labels = host.split(".")[-max_host_labels:] if rules_by_host else []
        host_rules = (
            rule
            for i in range(len(host_labels))
            for rule in rules_by_host.get(".".join(host_labels[i:]), ())
        )
        matches = [
            (len(rule.name), rule.verdict, rule.name)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        host_words, score = model.judge(host, path)
        _, verdict, rule_name = max(
            matches, default=(0, "block" if score > threshold else "allow", None)
        )
        return rule_name, verdict, host_words, score

    return_type = "rule string, verdict string, host_words array<string>, score double"
    arrow_return_type = arrow_type(return_type)

    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(classify_url, _decode_strings(hosts), _decode_strings(paths))),
            arrow_return_type,
        )

    parsed = pages.withColumns({"host": extract_host("url"), "path": path_of("url")})
    return with_struct_fields(
        parsed,
        make_arrow_udf(pages.sparkSession, classify_batch, return_type)("host", "path"),
    )


def _decode_strings(column: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in column.cast(pa.large_binary()).to_pylist()
    ]


def _hash_features(host_words: list[str], path_words: list[str]) -> list[int]:
    """Hash words to feature indices, using different seeds so host and path words are separate features."""
    parts = enumerate([host_words, path_words])
    return [
        zlib.crc32(word.encode(), seed) % NUM_FEATURES
        for seed, words in parts
        for word in words
    ]
