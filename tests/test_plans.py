"""Physical plan tests for column pruning, shuffles, predicate pushdown and JSON parsing."""

from __future__ import annotations

import re

import pytest

from lorehouse.cli import discover_queries
from tests.support import get_physical_plan

QUERIES = discover_queries()

# Expected columns for each scan, keyed by query name.
COLUMNS_READ = {
    "bridge_creature_abilities": [{"id", "abilities", "species"}],
    "check_recency": [{"url", "fetched_at", "http_status"}],
    "fact_creature_stats": [{"id", "stats"}],
    "height_histogram": [{"height"}],
    "report_name_lengths": [{"name"}, {"name"}, {"code", "title", "type_code"}],
    "report_size_comparison": [{"height", "mass"}, {"height", "weight"}],
    "url_parts": [{"page_id", "url"}],
}
SHUFFLE_FREE_QUERIES = [
    "bridge_creature_abilities",
    "check_row_rules",
    "dim_characters",
    "dim_moves",
    "fact_creature_stats",
    "fact_creatures",
    "lineage_hard_coded_references",
    "report_populated_locations",
    "report_top_creatures",
    "unpivot_card_numbers",
]


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_scans_prune_unused_columns(spark, small_dir, name):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(QUERIES[name](spark, small_dir))
    )
    assert [
        set(re.findall(r"(\w+):", schema)) for schema in read_schemas
    ] == COLUMNS_READ[name]


@pytest.mark.parametrize("name", SHUFFLE_FREE_QUERIES)
def test_row_level_queries_do_not_shuffle(spark, large_dir, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, large_dir))


def test_response_filters_are_pushed_down_to_scan(spark, small_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            get_physical_plan(QUERIES["check_table_equality"](spark, small_dir)),
        )
    )
    for condition in (
        "http_status,200",
        "kind,data",
        "api_source,saga",
        "endpoint,planets",
    ):
        assert f"EqualTo({condition})" in pushed_filters


@pytest.mark.parametrize(
    ("name", "documents"),
    [("fact_creatures", 3), ("bridge_creature_moves", 3), ("dim_moves", 4)],
)
def test_each_json_column_is_parsed_once(spark, small_dir, name, documents):
    assert (
        get_physical_plan(QUERIES[name](spark, small_dir)).count("from_json(")
        == documents
    )
