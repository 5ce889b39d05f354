"""Tests for refreshing a warehouse from landed API responses. All rows are synthetic."""

from __future__ import annotations

import pytest

from lorehouse.expected import expected_sql
from lorehouse.operators.merge import diff_rows
from lorehouse.plans import build, queries, refresh
from lorehouse.plans.catalog import get_models
from lorehouse.plans.model import LOADED_AT, compute_from_raw
from tests.awkward_rows import SAGA, person, make_response, make_saga_entry
from tests.support import make_df, collect_sorted_rows, run_sql, write_tables

MARTS = get_models(["obt_saga", "fact_creatures"])
RAW_TABLE_ROWS = {
    "raw_people": [
        {"id": 1, "name": "Ada", "height": "170"},
        {"id": 2, "name": "Bo"},
        {"id": 3, "name": "Cy"},
    ],
    "raw_planets": [{"id": 1, "name": "Home"}],
    "raw_films": [{"id": 7, "title": "First", "characters": '["2"]'}],
    "raw_creatures": [{"id": 1, "name": "mite"}],
}
LANDED_RESPONSES = [
    person(1, "1", name="Ada", homeworld=f"{SAGA}planets/1"),
    person(2, "4", name="Di"),
    make_response(
        3,
        "saga_films",
        {
            "result": [
                make_saga_entry("7", title="First", characters=[f"{SAGA}people/4", 2])
            ]
        },
    ),
]


@pytest.fixture
def warehouse(spark, store, tmp_path):
    refresh.import_raw_tables(
        store, write_tables(tmp_path / "raw", RAW_TABLE_ROWS), RAW_TABLE_ROWS
    )
    build.build(spark, store.folder.path, store.folder.path, MARTS)
    return store


def collect_refresh_counts(warehouse) -> dict[str, tuple]:
    counts_df = refresh.refresh(
        make_df(warehouse.spark, LANDED_RESPONSES, "api_responses"), warehouse
    )
    return {row[0]: row[1:] for row in collect_sorted_rows(counts_df)}


def test_refresh_updates_only_affected_marts_and_is_idempotent(spark, warehouse):
    creatures_snapshot = warehouse.current("fact_creatures")
    counts = collect_refresh_counts(warehouse)
    assert (counts["obt_saga"], counts["fact_creatures"]) == (
        (2, 1, 1, 1),
        (0, 0, 0, 1),
    )
    assert warehouse.current("fact_creatures") == creatures_snapshot
    assert collect_sorted_rows(
        warehouse.read("raw_people").filter("id = 1"), "height", "homeworld"
    ) == [(None, "1")]
    rebuilt_df = compute_from_raw(MARTS[0], spark, warehouse.folder.path)
    assert collect_sorted_rows(
        warehouse.read("obt_saga").drop(LOADED_AT)
    ) == collect_sorted_rows(rebuilt_df)

    snapshots = list(map(warehouse.current, warehouse.tables()))
    assert collect_refresh_counts(warehouse)["obt_saga"] == (0, 0, 0, 4)
    assert list(map(warehouse.current, warehouse.tables())) == snapshots


def test_refresh_recovers_from_failure_after_raw_table_update(warehouse, monkeypatch):
    def fail_rebuild(*_):
        raise OSError("stopped before the marts")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(build, "rebuild", fail_rebuild)
        collect_refresh_counts(warehouse)
    assert collect_refresh_counts(warehouse)["obt_saga"] == (2, 1, 1, 1)


def test_refresh_inserts_one_row_per_new_person_into_sample_marts(spark, small_dir):
    counts = {
        row.table_name: row
        for row in queries.refresh_changed_marts(spark, small_dir).collect()
    }
    actions = run_sql(expected_sql("merge_people_into_raw"), small_dir)[
        "action"
    ].to_pylist()
    assert len(counts) == 5
    assert (
        counts["dim_saga_characters"].inserted
        == counts["obt_all_universes"].inserted
        == actions.count("inserted")
    )
    assert sum(counts["dim_saga_characters"][1:]) == len(actions)
    assert counts["fact_creatures"][1:4] == (0, 0, 0)


def test_diff_rows_handles_null_keys_and_values(spark):
    before_df = make_df(
        spark,
        [(None, "a", None), (1, "a", None), (2, None, None)],
        "key int, one string, two string",
    )
    after_df = make_df(
        spark,
        [(None, "a", None), (1, None, "a"), (3, None, None)],
        "key int, one string, two string",
    )
    expected_changes = [
        (None, "unchanged"),
        (1, "updated"),
        (2, "deleted"),
        (3, "inserted"),
    ]
    assert (
        collect_sorted_rows(diff_rows(before_df, after_df, ["key"])) == expected_changes
    )
