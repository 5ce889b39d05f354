"""Fuzz tests comparing JSON-parsing jobs with their reference SQL on randomly corrupted sample tables."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest

from lorehouse.cli import discover_queries
from lorehouse.expected import expected_sql
from lorehouse.ingest.loader import load_landing, read_stored_cells
from lorehouse.sources.tables import JSON_COLUMNS, get_table_path
from tests.support import assert_matches_sql, write_tables

MUTATED_COLUMNS = JSON_COLUMNS | {
    "api_responses": ["body"],
    "raw_people": [],
    "raw_planets": [],
}
del MUTATED_COLUMNS["raw_items"]

MUTATION_VALUES = [
    None,
    True,
    0,
    -1,
    2.5,
    3.0,
    10**20,
    "",
    "01",
    "[x]",
    'q"[',
    "true",
    "é\n",
    [],
    [[]],
    {},
    {"name": 5},
]
QUERIES = [
    "bridge_creature_abilities",
    "bridge_creature_moves",
    "bridge_film_links",
    "dim_moves",
    "discover_raw_schema",
    "export_cards_csv",
    "fact_type_matchups",
    "find_missing_details",
    "load_items_evolving",
    "load_raw_tables",
    "merge_people_into_raw",
    "stage_creatures",
    "validate_responses",
]


def mutated(value: object, rng: random.Random) -> object:
    """Return the JSON value with some fields randomly dropped and some values replaced from MUTATION_VALUES."""
    if rng.random() < 0.05:
        return rng.choice(MUTATION_VALUES)
    if isinstance(value, list):
        return [mutated(item, rng) for item in value]
    if isinstance(value, dict):
        return {
            key: mutated(item, rng)
            for key, item in value.items()
            if rng.random() > 0.03
        }
    return value


def mutate_text(text: str | None) -> str | None:
    """Mutate a JSON string, using the text as the seed so that duplicate responses remain duplicates."""
    try:
        return json.dumps(mutated(json.loads(text or ""), random.Random(text)))
    except ValueError:
        return text


@pytest.fixture(scope="module")
def mutated_dir(spark, small_dir, tmp_path_factory) -> str:
    tables = {}
    for name, columns in MUTATED_COLUMNS.items():
        rows = pq.read_table(get_table_path(small_dir, name)).to_pylist()
        tables[name] = [
            row | {column: mutate_text(row[column]) for column in columns}
            for row in rows
        ]
    return write_tables(tmp_path_factory.mktemp("mutated"), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_on_mutated_json(spark, mutated_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, mutated_dir), expected_sql(name), mutated_dir
    )


def test_full_load_matches_incremental_load(spark, store, mutated_dir):
    load_landing(spark, get_table_path(mutated_dir, "api_responses"), store.folder.path)
    assert_matches_sql(
        read_stored_cells(store), expected_sql("load_pulls_incrementally"), mutated_dir
    )
