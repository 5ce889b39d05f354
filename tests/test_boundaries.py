"""Test classification boundaries against hand-computed expected values. All rows are synthetic."""

from __future__ import annotations

import json
import re

import pytest

from lorehouse.plans import queries
from lorehouse.plans.type_ratings import (
    DEFENSIVE_RATINGS,
    OFFENSIVE_RATINGS,
    TYPE_PROFILES,
)
from lorehouse.quality.queries import run_source_checks
from tests.support import collect_sorted_rows, write_tables

STARSHIP = "raw_craft", {"kind": "starship"}, queries.fact_starship_profiles
FILM = "raw_films", {}, queries.dim_film_traits
MOVE = "raw_moves", {"accuracy": "90"}, queries.fact_move_ratings
CARD = "raw_cards", {"code": "1", "type_code": "event"}, queries.fact_card_power

# Output column -> ((source table, shared fields, query), raw input column, expected class per raw value).
BOUNDARY_CASES = {
    "size_class": (
        STARSHIP,
        "length_m",
        {"20": "Tiny", "20.1": "Small", "1,000": "Very Large", "n/a": "Unknown"},
    ),
    "drive_class": (
        STARSHIP,
        "hyperdrive_rating",
        {"0.5": "Ultra Fast", "0.51": "Very Fast", "4": "Slow"},
    ),
    "cost_class": (
        STARSHIP,
        "cost_in_credits",
        {"0": "Affordable", "99999": "Affordable", "100000": "Moderate"},
    ),
    "era": (
        FILM,
        "episode_id",
        {"0": "Various", "3": "Republic Era", "4": "Imperial Era", "10": "Various"},
    ),
    "accuracy_class": (
        MOVE,
        "accuracy",
        {"49": "Very Inaccurate", "50": "Inaccurate", "101": "Unknown"},
    ),
    "competitive_score": (
        MOVE,
        "power",
        {"101": 9, "100": 8, "80": 8, "79": 7, "69": 6, "59": 1, "39": 2},
    ),
    "power_tier": (
        CARD,
        "cost",
        {"1": "Low", "2": "Medium", "3": "Medium", "4": "High", "X": "Low"},
    ),
}


@pytest.mark.parametrize("column", BOUNDARY_CASES)
def test_classifies_boundary_values(spark, tmp_path, column):
    (table, shared_fields, query), raw_column, expected = BOUNDARY_CASES[column]
    rows = [
        {"id": i, **shared_fields, raw_column: value}
        for i, value in enumerate(expected)
    ]
    result_df = query(spark, write_tables(tmp_path, {table: rows}))
    assert collect_sorted_rows(result_df, result_df.columns[0], column) == list(
        enumerate(expected.values())
    )


def test_curated_cards_are_assigned_top_tiers(spark, tmp_path):
    pack_by_code = {
        "00001": "core",
        "00002": "core",
        "00006": "core",
        "00012": None,
        "00099": None,
    }
    cards = [
        {"id": int(code), "code": code, "faction_code": "f", "pack_code": pack}
        for code, pack in pack_by_code.items()
    ]
    standing_df = queries.fact_card_standing(
        spark, write_tables(tmp_path, {"raw_cards": cards})
    )
    assert collect_sorted_rows(
        standing_df, "card_id", "popularity_tier", "deck_impact"
    ) == [
        (1, "Staple", "Medium Impact"),
        (2, "Meta Defining", "High Impact"),
        (6, "Meta Defining", "Auto-include"),
        (12, "Niche", "Auto-include"),
        (99, "Niche", "Low Impact"),
    ]


def test_move_priority_check_enforces_lower_bound(spark, tmp_path):
    moves = [
        {"id": i, "priority": priority}
        for i, priority in enumerate(["-9", "-8", "-7", "5", "6", "--9", None])
    ]
    results_df = run_source_checks(spark, write_tables(tmp_path, {"raw_moves": moves}))
    assert collect_sorted_rows(
        results_df.filter("check_name = 'move_priority'"), "failures"
    ) == [(3,)]


def test_type_rating_lookup_is_case_sensitive(spark, tmp_path):
    names = ["ember", "ember", "Ember", None]
    creatures = [
        {"id": i, "types": json.dumps([{"slot": 1, "type": {"name": n}}])}
        for i, n in enumerate(names)
    ]
    assert collect_sorted_rows(
        queries.dim_type_ratings(
            spark, write_tables(tmp_path, {"raw_creatures": creatures})
        )
    ) == [
        ("Ember", 6, 6, [], "#CCCCCC"),
        ("ember", 9, 7, ["moss", "tide"], "#EE6A2C"),
    ]


def test_every_rated_type_has_unique_color_and_valid_partners():
    for ratings in (OFFENSIVE_RATINGS, DEFENSIVE_RATINGS):
        assert sorted(name for names in ratings.values() for name in names) == list(
            TYPE_PROFILES
        )
    assert len({color for color, _ in TYPE_PROFILES.values()}) == 18
    for name, (color, partners) in TYPE_PROFILES.items():
        assert re.fullmatch("#[0-9A-F]{6}", color)
        assert (
            len(partners)
            == len({*partners} & (TYPE_PROFILES.keys() - {name}))
            in (2, 3)
        )


def test_curated_attributes_propagate_to_every_mart(spark, small_dir):
    rows = collect_sorted_rows(
        queries.curated_mart_attributes(spark, small_dir),
        "table_name",
        "row_key",
        "attribute",
        "value",
    )
    attributes = {row[:3]: row[3] for row in rows}
    assert len(attributes) == len(rows)
    assert attributes["fact_card_standing", "6", "deck_impact"] == "Auto-include"
    assert attributes["dim_faction_profiles", "nulkin", "release_class"] == "Deluxe Box"
    assert attributes["fact_starship_profiles", "6", "story_era"] == "Prequel Era"
    assert {"dim_ability_traits", "bridge_pilot_profiles"} <= {
        table for table, _, _, value in rows if value
    }
