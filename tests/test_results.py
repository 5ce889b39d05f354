"""Tests that compare each query's result with its reference SQL."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from lorehouse.cli import discover_queries
from lorehouse.expected import expected_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if (Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql").exists()
}

# Physical operators that compare all pairs of rows or serialize rows to Python workers.
UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")

ORDERED_OR_SALTED = [
    "assign_position_ids",
    "bridge_character_films",
    "bridge_film_planets",
    "character_starship_pairs",
    "check_exclusive_ranges",
    "check_sequences",
    "creature_stat_percentiles",
    "dim_abilities",
    "dim_creature_types",
    "dim_planets",
    "dim_saga_characters",
    "dim_species",
    "fact_starships",
    "lineage_fanout",
]
QUERIES_WITH_DATA_DEPENDENT_STEPS = [
    "check_row_counts",
    "dim_abilities",
    "dual_type_coverage",
    "export_cards_csv",
    "lineage_build_order",
    "lineage_coverage",
    "lineage_exposure_sources",
    "lineage_impact",
    "lineage_scorecard",
    "load_build_report",
    "load_pulls_incrementally",
    "load_raw_tables",
    "merge_people_into_raw",
    "report_headline_counts",
    "run_mart_checks",
    "run_operational_checks",
    "stage_items",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables_without_unwanted_operators(
    spark, small_dir, name
):
    result_df = QUERIES[name](spark, small_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    assert_matches_sql(result_df, expected_sql(name), small_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), expected_sql(name), awkward_dir
    )


@pytest.mark.parametrize("any_task_size", [7], indirect=True)
@pytest.mark.parametrize("name", ORDERED_OR_SALTED)
def test_matches_sql_with_groups_split_across_tasks(
    spark, medium_dir, any_task_size, name
):
    assert_matches_sql(QUERIES[name](spark, medium_dir), expected_sql(name), medium_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_DATA_DEPENDENT_STEPS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), expected_sql(name), empty_dir)
