"""Test the CLI end to end, from loading raw API responses to querying the warehouse."""

from __future__ import annotations

import json
import shutil

import pytest

from lorehouse import cli
from lorehouse.sources.tables import get_table_path


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test session and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    return lambda *args: (cli.main(list(map(str, args))), capsys.readouterr().out)


def test_load_build_test_report_and_query(run, awkward_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    assert (
        '"table": "saga_people"'
        in run("load", get_table_path(awkward_dir, "api_responses"), raw_dir)[1]
    )
    assert (
        '"status": "built"'
        in run("build", raw_dir, warehouse_dir, "--model", "dim_characters")[1]
    )
    assert '"status": "kept"' in run("resume", warehouse_dir)[1]
    models_by_name = {
        model["model"]: model
        for model in map(json.loads, run("models", warehouse_dir)[1].splitlines())
    }
    assert (
        models_by_name["dim_characters"]["row_count"],
        models_by_name["dim_films"]["row_count"],
    ) == (4, None)
    exit_code, stdout = run(
        "test",
        raw_dir,
        tmp_path / "checks",
        "--warehouse",
        warehouse_dir,
        "--table",
        "dim_characters",
    )
    statuses = {
        result["check_name"]: result["status"]
        for result in map(json.loads, stdout.splitlines())
    }
    assert exit_code == 0
    assert statuses == {
        "dim_characters_key_unique": "pass",
        "character_key": "pass",
        "character_name": "warn",
    }
    extract = "report_name_lengths"
    assert run(
        "reports", raw_dir, warehouse_dir, tmp_path / "extracts", "--extract", extract
    ) == (0, f"{extract}\n")
    query = "SELECT character_name FROM dim_characters JOIN stg_people ON raw_id = people_id WHERE height = 201"
    assert "[Ada]" in run("sql", raw_dir, warehouse_dir, query)[1]


def test_exit_code_is_nonzero_only_on_error(run, awkward_dir, tmp_path):
    assert (
        run(
            "test",
            awkward_dir,
            tmp_path,
            "--table",
            "stg_planets",
            "--type",
            "accepted_range",
        )[0]
        == 0
    )
    assert run("monitor", awkward_dir, tmp_path, "--as-of", "2030-01-01")[0] == 1
    assert run("build", awkward_dir, tmp_path, "--model", "no_such_model")[0] == 1

    custom_checks = [
        {
            "name": "named",
            "table": "raw_people",
            "rule": {"type": "not_null", "column": "name"},
        }
    ]
    (tmp_path / "checks.json").write_text(json.dumps(custom_checks))
    exit_code, stdout = run(
        "test", awkward_dir, tmp_path, "--checks", tmp_path / "checks.json"
    )
    assert (exit_code, json.loads(stdout)["failures"]) == (1, 3)


def test_triage_export_audit_and_stream(run, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(get_table_path(awkward_dir, "api_responses"), landing_dir)
    assert "bad_json" in run("triage", landing_dir, tmp_path / "triage")[1]
    assert run("export", landing_dir, tmp_path / "csv") == (
        0,
        f"{tmp_path}/csv/cards/v00000001\n",
    )
    (tmp_path / "audit.json").write_text(
        json.dumps({"thresholds": {"too_many_joins": 10}})
    )
    _, stdout = run(
        "audit", awkward_dir, tmp_path / "audit", "--settings", tmp_path / "audit.json"
    )
    assert "source_fanout" in stdout
    assert "root_model" not in stdout
    assert "too_many_joins" not in stdout
    assert (
        run(
            "stream",
            landing_dir,
            tmp_path / "live",
            "character_checks",
            "--raw",
            awkward_dir,
        )[0]
        == 0
    )
    assert (tmp_path / "live" / "quarantined_characters").is_dir()


def test_named_query_is_materialized_as_table(run, awkward_dir, tmp_path):
    exit_code, stdout = run("query", awkward_dir, tmp_path, "url_parts")
    assert (exit_code, json.loads(stdout)) == (
        0,
        {"table": "url_parts", "row_count": 6},
    )
    assert run("query", awkward_dir, tmp_path, "no_such_query")[0] == 1
