"""Tests for building a warehouse, resuming failed builds and generating reports."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lorehouse.expected import expected_sql
from lorehouse.functions.rules import Contains, RuleList
from lorehouse.plans import (
    build,
    cards,
    conformed,
    craft,
    labels,
    queries,
    saga,
    staging,
    wide,
)
from lorehouse.plans.catalog import MARTS, TRAIT_MODELS
from lorehouse.plans.model import LOADED_AT, Frames, Model, compute_from_raw
from lorehouse.quality import suite
from lorehouse.quality.runner import ChecksFailed
from lorehouse.reports import extracts, landing_report
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import get_table_path
from tests.awkward_rows import SAGA, person, make_response, make_saga_entry
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables


def make_failing_model(model: Model) -> Model:
    """Return a copy of the model that raises an error at write time."""
    error_col = F.raise_error("stop").cast("string")
    return replace(
        model, transform=lambda *inputs: model(*inputs).withColumn("poison", error_col)
    )


def get_statuses_by_model(results: list[build.ModelResult]) -> dict[str, str]:
    return {result.model: result.status for result in results}


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    build.build(spark, small_dir, store.folder.path, MARTS + TRAIT_MODELS)
    return store


@pytest.mark.parametrize("name", [mart.name for mart in MARTS])
def test_stored_marts_have_expected_rows_and_load_timestamp(warehouse, small_dir, name):
    mart_df = warehouse.read(name)
    assert mart_df.dtypes[-1] == (LOADED_AT, "timestamp")
    assert_matches_sql(mart_df.drop(LOADED_AT), expected_sql(name), small_dir)


def test_stored_models_have_unique_keys(spark, warehouse, small_dir, tmp_path):
    results = suite.run_suite(
        Frames(spark, small_dir, warehouse),
        str(tmp_path),
        suite.build_key_checks(MARTS + TRAIT_MODELS),
    )
    assert [result for result in results if result.status != "pass"] == []


def test_extracts_reuse_stored_marts(spark, warehouse, small_dir, tmp_path):
    snapshots_before = {name: warehouse.current(name) for name in warehouse.tables()}
    extract_store = extracts.refresh_extracts(
        spark, small_dir, warehouse.folder.path, str(tmp_path)
    )
    assert {
        name: warehouse.current(name) for name in warehouse.tables()
    } == snapshots_before
    assert extract_store.tables() == sorted([*extracts.EXTRACTS, extracts.TABLE_LIST])
    row_counts = collect_sorted_rows(
        extract_store.read(extracts.TABLE_LIST), "table_name", "row_count"
    )
    assert row_counts == [
        (name, snapshot.row_count) for name, snapshot in snapshots_before.items()
    ]
    for name in extracts.EXTRACTS:
        if name.startswith("report_"):
            assert_matches_sql(extract_store.read(name), expected_sql(name), small_dir)


def test_model_failure_skips_only_downstream_models_and_is_logged(
    spark, awkward_dir, store
):
    failing_model = make_failing_model(saga.dim_saga_characters)
    downstream_model = replace(
        wide.obt_all_universes, inputs=[failing_model, wide.obt_all_universes.inputs[1]]
    )
    with pytest.raises(build.BuildFailed) as exc_info:
        build.build(
            spark, awkward_dir, store.folder.path, [downstream_model, cards.dim_cards]
        )
    expected = {
        "int_film_lists": "built",
        "dim_saga_characters": "failed",
        "int_creatures": "built",
        "obt_all_universes": "skipped",
        "dim_cards": "built",
    }
    assert get_statuses_by_model(exc_info.value.outcomes) == expected
    assert store.tables() == ["dim_cards", "int_creatures", "int_film_lists"]
    (log_path,) = Path(store.folder.path).glob("_runs/*/outcomes.json")
    assert {
        entry["model"]: entry["status"] for entry in json.loads(log_path.read_text())
    } == expected


def test_resume_keeps_completed_tables_and_rebuilds_stale_tables(
    spark, awkward_dir, small_dir, store
):
    completed = cards.dim_cards
    failed = conformed.dim_locations
    build.build(spark, awkward_dir, store.folder.path, [completed, failed])
    old_rows = collect_sorted_rows(store.read(failed.name))
    with pytest.raises(build.BuildFailed):
        build.build(
            spark, small_dir, store.folder.path, [completed, make_failing_model(failed)]
        )
    assert collect_sorted_rows(store.read(failed.name)) == old_rows

    completed_snapshot = store.current(completed.name)
    build.build_missing(spark, small_dir, store.folder.path, [failed])
    assert get_statuses_by_model(build.resume(spark, store.folder.path)) == {
        completed.name: "kept",
        failed.name: "built",
    }
    assert store.current(completed.name) == completed_snapshot
    assert_matches_sql(
        store.read(failed.name).drop(LOADED_AT), expected_sql(failed.name), small_dir
    )
    assert set(
        get_statuses_by_model(build.resume(spark, store.folder.path)).values()
    ) == {"kept"}


def test_failed_check_blocks_publish_but_warning_does_not(spark, awkward_dir, store):
    null_key_df = compute_from_raw(wide.obt_saga, spark, awkward_dir).withColumn(
        "people_id", F.lit(None).cast("bigint")
    )
    with pytest.raises(ChecksFailed, match="people_id"):
        build.publish_model(store, wide.obt_saga, null_key_df)
    snapshot = build.publish_model(
        store,
        wide.obt_all_universes,
        compute_from_raw(wide.obt_all_universes, spark, awkward_dir),
    )
    assert store.tables() == ["obt_all_universes"]
    assert [check["status"] for check in snapshot.notes["checks"]] == [
        "pass",
        "pass",
        "warn",
    ]


def test_builds_from_landed_responses(spark, tmp_path):
    film = make_saga_entry(
        "9", title="Dawn", characters=[f"{SAGA}people/1", f"{SAGA}people/404"]
    )
    responses = [
        person(1, "1", name="Ada", height="170", homeworld=f"{SAGA}planets/5"),
        person(2, "2", name="Bo"),
        make_response(3, "saga_planets", {"result": make_saga_entry("5", name="Vey")}),
        make_response(4, "saga_films", {"result": [film]}),
    ]
    result_df = queries.build_from_landing(
        spark, write_tables(tmp_path, {"api_responses": responses})
    )
    rows = collect_sorted_rows(
        result_df, "character_name", "height_cm", "planet_name", "film_title"
    )
    assert rows == [("Ada", 170, "Vey", "Dawn"), ("Bo", None, None, None)]


def test_landing_report_is_idempotent_and_fails_on_duplicate_keys(
    spark, awkward_dir, store, monkeypatch
):
    def run_report() -> dict[str, list]:
        landing_report.load_and_report(
            spark, get_table_path(awkward_dir, "api_responses"), store.folder.path
        )
        return {name: collect_sorted_rows(store.read(name)) for name in store.tables()}

    assert run_report() == run_report()
    published_snapshot = store.current(landing_report.EXTRACT_TABLE)
    characters_df = store.read(landing_report.DIMENSION_TABLE)
    monkeypatch.setattr(
        landing_report,
        "landed_characters",
        lambda _: characters_df.union(characters_df),
    )
    with pytest.raises(ChecksFailed, match="character_key_unique"):
        run_report()
    assert store.current(landing_report.EXTRACT_TABLE) == published_snapshot


def test_craft_classification_accepts_custom_rules(spark, awkward_dir):
    rules = {
        "vehicle": RuleList(
            [("Legged", Contains("craft_class", ["walker"]))], default="Rolling"
        )
    }
    classified_df = craft.craft_classes(
        compute_from_raw(staging.stg_craft, spark, awkward_dir),
        purposes=rules,
        sizes={},
    )
    rows = collect_sorted_rows(classified_df.drop("craft_id").distinct())
    assert rows == [
        ("starship", None, None),
        ("vehicle", "Legged", None),
        ("vehicle", "Rolling", None),
    ]


def test_packaged_labels_cover_all_entity_types(spark, small_dir):
    rows = queries.curated_entity_labels(spark, small_dir).collect()
    labels_by_key = {
        (row.entity_type, row.entity_id, row.label_name): (
            row.label_value,
            row.is_curated,
        )
        for row in rows
    }
    assert len(labels_by_key) == len(rows)
    assert labels_by_key["character", "4", "alignment"] == ("Villain", True)
    assert labels_by_key["character", "6", "alignment"] == ("Neutral", False)
    assert labels_by_key["faction", "halcrest", "play_style"] == ("Economy Corp", True)
    entity_types = {
        "character",
        "pilot",
        "craft",
        "ability",
        "move",
        "creature_type",
        "faction",
        "card",
    }
    assert {row.entity_type for row in rows if row.is_curated} == entity_types


def test_custom_label_file_can_be_configured(spark, awkward_dir, tmp_path):
    label_file = tmp_path / "labels.csv"
    label_file.write_text(
        "entity,label,value,column,test,terms\nfaction,mood,Keen,name,is,a|b\nfaction,mood,Sly,code,contains,A|id\n"
    )
    session = spark.newSession()
    session.conf.set(labels.LABEL_FILE_CONFIG_KEY, str(label_file))
    assert collect_sorted_rows(queries.curated_entity_labels(session, awkward_dir)) == [
        ("faction", "a", "A", "mood", "Keen", True),
        ("faction", "idle", None, "mood", "Sly", True),
    ]
