"""Tests for the lineage audit's settings, output tables and warnings."""

from __future__ import annotations

from lorehouse.lineage import audit, code, conventions, scorecard
from lorehouse.lineage.graph import build_active_nodes, read_nodes
from lorehouse.lineage.settings import Layers, Thresholds
from tests.awkward_rows import node
from tests.support import make_df, collect_sorted_rows


def test_audit_applies_thresholds_and_exemptions_to_stored_findings(
    spark, awkward_dir, store, tmp_path, caplog
):
    exemptions_path = tmp_path / "exceptions.csv"
    exemptions_path.write_text(
        "rule,column,pattern\nundocumented,package_name,%\nsource_without_freshness,file_path,models/%\n"
    )
    exemptions = audit.read_exemptions(spark, str(exemptions_path))
    audit.run_audit(
        read_nodes(spark, awkward_dir), store, exemptions, Thresholds(too_many_joins=10)
    )

    rules = audit.node_rules(Thresholds())
    assert store.tables() == sorted(
        ["edges", "nodes", *[f"findings_{rule}" for rule in rules]]
    )
    assert (
        collect_sorted_rows(store.read("findings_too_many_joins"))
        == collect_sorted_rows(store.read("findings_undocumented"))
        == []
    )
    assert collect_sorted_rows(
        store.read("findings_source_without_freshness"), "unique_id"
    ) == [("source.q.b",)]
    assert "root_model" in caplog.text
    assert "undocumented" not in caplog.text


def test_exemptions_apply_to_edge_and_code_rules(spark, awkward_dir, store):
    exemptions = [
        audit.Exemption("hard_coded_reference", "file_path", "%/b.sql"),
        audit.Exemption("staging_on_staging", "package_name", "p"),
    ]
    findings = collect_sorted_rows(
        scorecard.all_findings(read_nodes(spark, awkward_dir), store, exemptions),
        "rule_name",
        "unique_id",
    )
    assert [
        node_id for rule, node_id in findings if rule == "hard_coded_reference"
    ] == ["model.p.stg_c"]
    assert ("staging_on_staging", "model.p.stg_c") not in findings
    assert ("staging_on_downstream", "model.p.stg_c") in findings


def test_layer_prefixes_and_folders_are_configurable(spark):
    resources = [
        node("model.p.fact_a", file_path="m/bronze/a.sql"),
        node("model.p.stg_b", file_path="m/gold/bronze/gold/b.sql"),
        node("model.p.c", file_path="m/marts/c.sql"),
    ]
    layers = Layers(
        prefixes={"fact_": "marts"}, folders={"bronze": "staging", "gold": "marts"}
    )
    nodes_df = build_active_nodes(make_df(spark, resources, "lineage_nodes"), layers)
    assert collect_sorted_rows(nodes_df, "name", "layer") == [
        ("c", "other"),
        ("fact_a", "marts"),
        ("stg_b", "staging"),
    ]


def test_coverage_warns_only_below_target(spark, awkward_dir, caplog):
    conventions.check_coverage(read_nodes(spark, awkward_dir), target_pct=1)
    assert "coverage" not in caplog.text
    conventions.check_coverage(read_nodes(spark, awkward_dir))
    assert "test_coverage_pct" in caplog.text
    assert "documentation_coverage_pct" in caplog.text


def test_unclosed_jinja_vars_do_not_make_reference_search_quadratic(spark):
    sql = "join {{ var(" * 100_000 + " from raw.last_table"
    nodes_df = build_active_nodes(
        make_df(spark, [node("model.p.unclosed", raw_code=sql)], "lineage_nodes")
    )
    assert collect_sorted_rows(code.hard_coded_references(nodes_df)) == [
        ("model.p.unclosed", 1, "raw.last_table")
    ]


def test_long_sql_is_analyzed_without_truncation(spark):
    sql = (
        "select "
        + "a and " * 50_000
        + "b from "
        + "x" * 200_000
        + " " * 100_000
        + "join raw.last_table"
    )
    nodes_df = build_active_nodes(
        make_df(spark, [node("model.p.long", raw_code=sql)], "lineage_nodes")
    )
    assert collect_sorted_rows(code.compute_complexity(nodes_df)) == [
        ("model.p.long", 1, 5002.0)
    ]
    assert collect_sorted_rows(code.hard_coded_references(nodes_df)) == [
        ("model.p.long", 1, "raw.last_table")
    ]
