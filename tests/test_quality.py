"""Tests that each data quality rule type detects known violations and that the runner reports them."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from lorehouse.quality import findings, rules, runner, suite
from lorehouse.quality.runner import Check
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id int, team string, name string, low int, high int, share double, day date"
ROWS = [
    (1, "a", "Ada", 0, 5, 0.101, date(2024, 1, 1)),
    (2, "a", " ", 5, 9, 0.2, date(2024, 2, 1)),
    (2, "a", None, 8, 8, 0.3, date(2024, 3, 1)),
    (5, "b", None, 1, 2, None, date(2024, 5, 1)),
]
OTHER_ROWS = [(1, "a", "Ada", 0, 5, 0.104, date(2024, 1, 1)), ROWS[3]]

# Each rule's JSON config and its expected failure count for the rows above.
EXPECTED = [
    ({"type": "not_null", "column": "name"}, 2),
    ({"type": "not_null", "column": "id"}, 0),
    ({"type": "not_empty", "column": "name"}, 1),
    ({"type": "not_empty", "column": "name", "trim": False}, 0),
    ({"type": "accepted_values", "column": "name", "values": ["Ada"]}, 1),
    ({"type": "not_accepted_values", "column": "team", "values": ["b"]}, 1),
    ({"type": "accepted_range", "column": "id", "lowest": 1, "highest": 2}, 1),
    ({"type": "accepted_range", "column": "id", "highest": 2, "inclusive": False}, 3),
    ({"type": "expression", "condition": "share < 0.3"}, 1),
    ({"type": "is_empty"}, 4),
    ({"type": "at_least_one", "column": "name"}, 0),
    ({"type": "at_least_one", "column": "name", "by": ["team"]}, 1),
    ({"type": "not_constant", "column": "id", "by": ["team"]}, 1),
    ({"type": "not_constant", "column": "share", "by": ["team"]}, 0),
    ({"type": "not_null_proportion", "column": "name", "at_least": 0.5}, 0),
    ({"type": "not_null_proportion", "column": "share", "at_most": 0.7}, 1),
    ({"type": "unique", "columns": ["id"]}, 1),
    ({"type": "unique", "columns": ["name"]}, 0),
    ({"type": "unique", "columns": ["id", "low"]}, 0),
    (
        {
            "type": "relationships",
            "column": "id",
            "parent": "other",
            "parent_column": "id",
        },
        2,
    ),
    (
        {
            "type": "relationships",
            "column": "id",
            "parent": "other",
            "parent_column": "high",
            "parent_where": "low = 1",
        },
        2,
    ),
    ({"type": "equal_row_count", "other": "other"}, 2),
    ({"type": "fewer_rows_than", "other": "other", "by": ["team"]}, 3),
    (
        {
            "type": "cardinality_equality",
            "column": "team",
            "other": "other",
            "other_column": "team",
        },
        1,
    ),
    ({"type": "equality", "other": "rows"}, 0),
    ({"type": "equality", "other": "other"}, 6),
    ({"type": "equality", "other": "other", "places": 2}, 4),
    ({"type": "equality", "other": "other", "columns": ["team"]}, 0),
    ({"type": "exclusive_ranges", "lower": "low", "upper": "high", "by": ["team"]}, 2),
    ({"type": "sequential_values", "column": "id"}, 2),
    ({"type": "sequential_values", "column": "day", "unit": "month"}, 1),
    (
        {
            "type": "recency",
            "column": "day",
            "age": 2,
            "unit": "month",
            "by": ["team"],
            "as_of": "2024-05-01T12:00",
        },
        0,
    ),
    (
        {
            "type": "recency",
            "column": "day",
            "age": 2,
            "unit": "month",
            "by": ["team"],
            "as_of": "2024-05-02",
        },
        1,
    ),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "rows": make_df(spark, ROWS, SCHEMA),
        "other": make_df(spark, OTHER_ROWS, SCHEMA),
    }.__getitem__


def test_each_rule_type_reports_expected_failure_count(spark, tables):
    assert {rule["type"] for rule, _ in EXPECTED} == set(rules.RULE_TYPES)
    checks = [
        Check.from_dict({"name": json.dumps(rule), "table": "rows", "rule": rule})
        for rule, _ in EXPECTED
    ]
    results = runner.run_checks(spark, checks, tables)
    actual = [
        (result.check_name, result.reason or result.failures) for result in results
    ]
    assert actual == [(json.dumps(rule), failures) for rule, failures in EXPECTED]


def test_runner_reports_statuses_and_summary_when_a_check_cannot_run(
    spark, tables, tmp_path
):
    checks = [
        Check("typo", "rows", rules.NotNull("nmae"), "warn"),
        Check("strict", "rows", rules.NotNull("name")),
        Check("tolerant", "rows", rules.NotNull("name"), tolerated=2),
        Check("mild", "rows", rules.NotNull("name"), "warn"),
        Check("filtered", "rows", rules.NotNull("name"), where="id = 1"),
    ]
    results = runner.run_checks(spark, checks, tables)
    outcomes = [(result.status, result.failures) for result in results]
    assert outcomes == [
        ("error", None),
        ("error", 2),
        ("warn", 2),
        ("warn", 2),
        ("pass", 0),
    ]
    summary = json.loads(
        Path(runner.write_summary(spark, results, str(tmp_path))).read_text()
    )
    assert (summary["status"], summary["totals"]) == (
        "error",
        {"error": 2, "warn": 2, "pass": 1},
    )
    runner.raise_on_error(results[2:])
    with pytest.raises(runner.ChecksFailed, match="typo, strict"):
        runner.raise_on_error(results)


def test_select_checks_filters_by_type_tag_and_table():
    def select_check_names(**filters) -> list[str]:
        return [
            check.name
            for check in runner.select_checks(suite.STAGING_CHECKS, **filters)
        ]

    assert select_check_names(kinds=["unique"]) == ["pack_code"]
    assert select_check_names(tables=["stg_films"]) == ["film_release", "film_episode"]
    assert select_check_names(kinds=["not_null"], tags=["saga"]) == [
        "people_name",
        "film_release",
    ]


@pytest.mark.parametrize(
    ("gaps", "allow_zero_length", "problems"),
    [
        ("allowed", True, [(4, "overlap"), (11, "invalid")]),
        ("allowed", False, [(4, "overlap"), (9, "zero_length"), (11, "invalid")]),
        (
            "not_allowed",
            True,
            [(2, "gap"), (4, "overlap"), (9, "gap"), (11, "invalid")],
        ),
        (
            "required",
            True,
            [(0, "no_gap"), (4, "overlap"), (6, "no_gap"), (11, "invalid")],
        ),
    ],
)
def test_range_conflicts_respect_gap_and_zero_length_policies(
    spark, gaps, allow_zero_length, problems
):
    ranges_df = make_df(
        spark, [(0, 2), (2, 3), (4, 7), (6, 9), (9, 9), (11, None)], "low int, high int"
    )
    conflicts_df = findings.find_range_conflicts(
        ranges_df, "low", "high", gaps=gaps, allow_zero_length=allow_zero_length
    )
    assert collect_sorted_rows(conflicts_df, "low", "problem") == problems


def test_diff_tables_rejects_mismatched_columns_unless_excluded(tables):
    missing_column_df = tables("other").drop("day")
    for options in ({}, {"columns": ["day"]}):
        with pytest.raises(ValueError, match="day"):
            findings.diff_tables(tables("rows"), missing_column_df, **options)
    assert (
        findings.diff_tables(
            tables("other"), missing_column_df, exclude=["DAY"]
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("as_of", "status"), [(date(2035, 6, 29), "pass"), (date(2035, 6, 30), "warn")]
)
def test_film_freshness_check_warns_after_ten_years(
    spark, awkward_dir, tmp_path, as_of, status
):
    suite.run_operational(spark, awkward_dir, str(tmp_path), as_of)
    (summary_path,) = tmp_path.glob("summary-*.json")
    status_by_check = {
        check["check_name"]: check["status"]
        for check in json.loads(summary_path.read_text())["checks"]
    }
    assert status_by_check == {
        "character_quality": "error",
        "height_limit": "error",
        "film_freshness": status,
    }


def test_recency_can_ignore_time_of_day(spark):
    events_df = make_df(spark, [(datetime(2024, 1, 1, 1, tzinfo=UTC),)], "at timestamp")
    as_of = datetime(2024, 1, 2, 23, tzinfo=UTC)
    assert findings.find_stale_groups(events_df, "at", as_of, 1, "day").count() == 1
    assert (
        findings.find_stale_groups(
            events_df, "at", as_of, 1, "day", whole_days=True
        ).count()
        == 0
    )
