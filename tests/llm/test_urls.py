"""Test word segmentation and URL classification. All sites are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from lorehouse.llm import queries
from lorehouse.llm.segmentation import Segmenter
from lorehouse.llm.urls import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.support import make_df, collect_sorted_rows

BAD = ["casino", "bonus", "pills", "cheap", "jackpot"]
GOOD = ["garden", "school", "library", "recipe", "therapist"]
NEUTRAL_WORDS = ["the", "best", "my", "online", "world"]


def enumerate_segmentations(name: str) -> list[list[str]]:
    return (
        [
            [name[:i], *rest]
            for i in range(1, len(name) + 1)
            for rest in enumerate_segmentations(name[i:])
        ]
        if name
        else [[]]
    )


def test_viterbi_finds_maximum_likelihood_segmentation():
    counts = {"a": 9, "ab": 30, "ba": 4, "abc": 2, "cab": 11, "bb": 1}
    total = sum(counts.values()) + 1

    def likelihood(words: list[str]) -> float:
        return math.prod(counts.get(word, 10.0 ** -len(word)) / total for word in words)

    segmenter = Segmenter(counts)
    for name in map("".join, product("abc", repeat=6)):
        assert "".join(segmenter.words(name)) == name
        assert math.isclose(
            likelihood(segmenter.words(name)),
            max(map(likelihood, enumerate_segmentations(name))),
        )


def test_classifier_generalizes_to_unseen_word_combinations(spark):
    rng = random.Random(2)
    labeled_urls = [
        (
            f"https://{prefix}{keyword}{suffix}{rng.randrange(99)}.test/{rng.choice(words)}",
            words is BAD,
        )
        for words in (BAD, GOOD)
        for prefix, keyword, suffix in product(NEUTRAL_WORDS, words, [*words, "zzq"])
    ]
    rng.shuffle(labeled_urls)
    train_df = make_df(
        spark,
        [*labeled_urls[:200], (None, True), ("http://x.test", None)],
        "url string, unwanted boolean",
    )
    model = fit_url_model(
        train_df, Segmenter(dict.fromkeys([*BAD, *GOOD, *NEUTRAL_WORDS, "rapist"], 100))
    )
    classified_df = classify_urls(
        make_df(spark, labeled_urls[200:], "url string, unwanted boolean"), model
    )
    assert set(collect_sorted_rows(classified_df, "unwanted", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }
    assert model.judge("MyTherapist24-online.test", "")[0] == [
        "my",
        "therapist",
        "online",
        "test",
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "x://É.example.com/de/\n://y": (
            "É.example.com",
            "/de/\n://y",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/1#/": ("a.org", "/fr/1", "org/fr/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        f"http://{'a' * 20_000}.planet/": (
            f"{'a' * 20_000}.planet",
            "/",
            None,
            "allow",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        UrlRule("block", "tie.test", "/"),
        UrlRule("allow", "tie.test", "/"),
    ]
    pages_df = make_df(spark, zip([*expected, None]), "url string").withColumns(
        {"host": F.lit(1), "Verdict": F.lit(2)}
    )
    classified_df = classify_urls(pages_df, UrlModel(Segmenter({}), -1.0, {}), rules)
    actual = Counter(
        collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
    )
    assert actual == Counter((url, *expected[url]) for url in [*expected, None])


def test_sample_pages_without_matching_rule_are_blocked_only_for_suspicious_hosts(
    spark, medium_dir
):
    host_verdicts = collect_sorted_rows(
        queries.url_verdicts(spark, medium_dir).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    suspicious_keywords = ("casino", "bets", "pills", "ads-", "spam", "adult")
    assert {
        (any(word in host for word in suspicious_keywords), verdict)
        for host, verdict in host_verdicts
    } == {
        (True, "block"),
        (False, "allow"),
    }
