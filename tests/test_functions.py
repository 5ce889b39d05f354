"""Test column expressions against values computed by hand or with exact arithmetic."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lorehouse.functions import (
    arithmetic,
    arrays,
    documents,
    geo,
    keys,
    links,
    rules,
    text,
    urls,
    values,
)
from tests.awkward_rows import CREATURES, SAGA
from tests.support import make_df, collect_sorted_rows, evaluate_expression

CASES = {
    "whole_number": (
        values.whole_number,
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "1\n": None, "+1": None},
    ),
    "decimal": (
        values.decimal_number,
        {"1,2,40.5": 1240.5, "1.": None, "1e3": None, "NaN": None, ",": None},
    ),
    "decimal_with_unit": (
        lambda c: values.decimal_number(c, "km"),
        {"900km": 900, "9mkm": 9, "9KM": None, "k9": None},
    ),
    "date": (
        values.iso_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02-29 ": None},
    ),
    "instant": (
        lambda c: F.unix_micros(values.instant(c)),
        {
            "1970-01-01T00:00:01.5Z": 1_500_000,
            "1970-01-01T00:00:60Z": None,
            "1970-01-01 00:00:00Z": None,
        },
    ),
    "slug": (text.slug, {"9 Lives - Inc.": "_9_lives_inc", "É1": "_1", None: ""}),
    "pieces": (
        lambda c: text.count_parts(c, " - "),
        {"a - b - ": 3, "a-b": 1, "": 0, None: 0},
    ),
    "amount": (
        lambda c: text.format_amount(values.parse_exact_decimal(c), "credits"),
        {
            "949.5": "950 credits",
            "999.5": "1,000 credits",
            "1004." + "9" * 30: "1.00 thousand credits",
            "1,005": "1.01 thousand credits",
            "999995": "1,000.00 thousand credits",
            "9" * 18: "1,000,000,000.00 billion credits",
            "n/a": "unknown",
        },
    ),
    "host": (
        urls.url_host,
        {
            "https://a.b/c": "a.b",
            "a.b?c=/": "a.b",
            "android-app://x/y": "x",
            None: None,
        },
    ),
    "path": (urls.url_path, {"https://a.b/c/d/#e?f": "c/d/#e", "http://a.b": ""}),
    "parameter": (
        lambda c: urls.url_parameter(c, "a.b"),
        {"?a.b=1=2&a.b=3": "1=2", "?axb=1": None, "?a.b=&": None},
    ),
    "saga_link": (
        lambda c: links.extract_link_id(F.col(c), "saga"),
        {
            f"{SAGA}people/7": "7",
            f"{SAGA}people/7/": f"{SAGA}people/7/",
            f"{CREATURES}a/7": f"{CREATURES}a/7",
        },
    ),
    "creature_link": (
        lambda c: links.extract_link_id(F.col(c), "creatures"),
        {f"{CREATURES}a/7//": "7", "a/7/": "a/7/"},
    ),
    "listed_links": (
        lambda c: links.replace_links_with_ids(F.col(c), "saga"),
        {
            f'["{SAGA}a/1",2,"{SAGA}a/3"]': '["1",2,"3"]',
            f'[{{"url":"{SAGA}a/1"}}]': f'[{{"url":"{SAGA}a/1"}}]',
        },
    ),
    # These malformed JSON documents are synthetic.
    "json_list": (
        documents.read_list,
        {'[1, "a", 3.0, null, {"b": [2]}]': ["1", "a", "3.0", None, '{"b":[2]}']}
        | {
            malformed: []
            for malformed in [
                "[1",
                "[1]]",
                "[1],[2]",
                "[1] x",
                "['a']",
                "[NaN]",
                "{}",
                "1",
                "",
                None,
            ]
        },
    ),
    "json_odd_elements": (
        lambda c: documents.read_list(c, "struct<a:struct<b:string>>")["a"]["b"],
        {
            '[7, {"a": {"b": 1}}, {"a": []}, {"a": {"b": "c"}}]': [
                None,
                "1",
                None,
                "c",
            ],
            '{"a": {"b": 1}}': [],
        },
    ),
    "json_fractions_beside_an_odd_element": (
        lambda c: documents.read_list(c, "struct<a:string>")["a"],
        {
            r'[7, {"a": 3.0}, {"a": "\"1.0"}, {"a": 1.5e1}, {"a": 2.5}]': [
                None,
                "3.0",
                '"1.0',
                "15.0",
                "2.5",
            ]
        },
    ),
    "json_flag": (
        lambda c: documents.json_flag(documents.read_json(c, "struct<a:variant>")["a"]),
        {
            '{"a": true}': True,
            '{"a": false}': False,
            '{"a": "true"}': None,
            '{"a": 1}': None,
            "{}": None,
        },
    ),
    "json_strings": (
        documents.string_elements,
        {'["1", 1, null, ["2"], "1"]': ["1", "1"], '"1"': []},
    ),
    "json_string": (
        lambda c: documents.json_string(F.col(c)),
        {'a"\n': '"a\\"\\n"', "": '""', None: None},
    ),
    "first_of_each": (
        lambda c: arrays.first_of_each(
            F.split(c, " "), lambda word: F.nullif(F.left(word, F.lit(1)), F.lit("-"))
        ),
        {"b2 a9 b1 -1 a0": ["a9", "b2"], "-": []},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_on_string_inputs(spark, name):
    expression, expected = CASES[name]
    assert (
        dict(
            zip(expected, evaluate_expression(spark, expression, expected), strict=True)
        )
        == expected
    )


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_exact_ratio_rounds_half_up_without_precision_loss(spark, places):
    rng = random.Random(places)
    pairs = [
        (rng.randrange(10 ** rng.randrange(1, 19)), rng.randrange(1, 2000))
        for _ in range(300)
    ]
    pairs += [
        (1, 8),
        (285, 1000),
        (10**18 - 1, 1),
        (5 * 10 ** (16 - places) - 1, 10**17),
    ]
    ratios_df = make_df(spark, pairs, "a bigint, b bigint").select(
        "a", "b", arithmetic.exact_ratio("a", "b", places)
    )
    for a, b, ratio in ratios_df.collect():
        assert Fraction(ratio) == Fraction(
            math.floor(Fraction(a * 10**places, b) + Fraction(1, 2)), 10**places
        )


def test_arithmetic_with_nulls_and_zeros(spark):
    df = make_df(spark, [(6, 4), (6, None), (None, None), (6, 0)], "a int, b int")
    expressions = [
        arithmetic.safe_add("a", "b"),
        arithmetic.safe_subtract("a", "b"),
        arithmetic.safe_divide("a", "b"),
    ]
    assert collect_sorted_rows(
        df.select(*expressions, arithmetic.rounded_ratio("a", "b", 0))
    ) == [
        (0, 0, None, None),
        (6, 6, None, None),
        (6, 6, None, None),
        (10, 2, 1.5, 2.0),
    ]


def test_width_bucket_lower_bound_is_inclusive(spark):
    heights = [49, 50, 74, 75, 249, 250, None]
    buckets = evaluate_expression(
        spark, lambda c: arithmetic.width_bucket(c, 50, 250, 8), heights, "int"
    )
    assert buckets == [0, 1, 1, 2, 8, 9, None]
    with pytest.raises(ValueError, match="rising range"):
        arithmetic.width_bucket("value", 5, 5, 2)


def test_surrogate_key_distinguishes_null_from_empty_string_by_default(spark):
    def md5(value: str) -> str:
        return hashlib.md5(value.encode()).hexdigest()

    default_keys = evaluate_expression(
        spark, lambda c: keys.surrogate_key(F.lit(1), c), ["é", "", None]
    )
    assert default_keys == [md5("1-é"), md5("1-"), md5(f"1-{keys.NULL_MARKER}")]
    assert (
        evaluate_expression(
            spark, lambda c: keys.surrogate_key(F.lit(1), c, null_marker=""), ["", None]
        )
        == [md5("1-")] * 2
    )


def test_haversine_distance(spark):
    points = [
        (0, 48.86, 2.35, 52.38, 4.9),
        (1, 10.0, 20.0, 10.0, 20.0),
        (2, 8.0, 0.0, -8.0, 180.0),
        (3, None, 0.0, 0.0, 0.0),
    ]
    df = make_df(spark, points, "at int, a double, b double, c double, d double")
    distance_columns = [
        geo.haversine_distance(*columns, unit="km") for columns in ("abcd", "cdab")
    ]
    distances = collect_sorted_rows(df.select("at", *distance_columns))
    forward = [row[1] for row in distances]
    reverse = [row[2] for row in distances]
    assert (
        forward
        == reverse
        == [pytest.approx(431, abs=1), 0, pytest.approx(math.pi * 3961 * 1.60934), None]
    )
    with pytest.raises(ValueError, match="unit"):
        geo.haversine_distance(*"abcd", unit="ft")


def test_applies_first_matching_rule_and_never_matches_null(spark):
    rule_list = rules.RuleList(
        [
            ("big pod", rules.Contains("name", ["POD"]), rules.Compare("size", ">", 5)),
            ("known", rules.OneOf("name", ["Pod", "bike"])),
        ],
        default="other",
    )
    df = make_df(
        spark,
        [(1, "pod", 6), (2, "pod", None), (3, None, 9)],
        "at int, name string, size int",
    )
    assert collect_sorted_rows(df.select("at", rule_list.classify())) == [
        (1, "big pod"),
        (2, "known"),
        (3, "other"),
    ]
