"""Tests comparing approximate statistics with exact results and evaluating the weight model on held-out rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from lorehouse.expected import expected_sql
from lorehouse.profiling import queries, weights
from tests.support import make_df, collect_sorted_rows, run_sql

ENTITY_SCHEMA = "universe string, entity_id bigint, height_cm double, weight_kg double"


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return (estimate == 0) == (exact == 0) and abs(estimate - exact) <= max(
        2, 0.05 * exact
    )


def test_column_profile(spark, data_dir):
    people = run_sql("SELECT * EXCLUDE id FROM raw_people", data_dir).to_pydict()
    profiles = queries.approx_column_profile(spark, data_dir).collect()
    assert [profile.column_name for profile in profiles] == list(people)
    for column_name, *exact_counts, approx_distinct in profiles:
        values = people[column_name]
        numeric_values = [
            value
            for value in values
            if value and value.isascii() and value.isdigit() and len(value) <= 18
        ]
        assert exact_counts == [
            len(values),
            values.count(None),
            values.count(""),
            len(numeric_values),
        ]
        assert is_close(approx_distinct, len(set(values) - {None}))


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sizes = defaultdict(list)
    for entity in run_sql(expected_sql("obt_all_universes"), data_dir).to_pylist():
        for measure, column in (("height", "height_cm"), ("weight", "weight_kg")):
            if entity[column] is not None:
                sizes[entity["universe"], measure].append(entity[column])
    quantile_rows = collect_sorted_rows(queries.approx_size_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile)
        for group in sorted(sizes)
        for percentile in queries.CLASS_PERCENTILES
    ]
    assert [row[:3] for row in quantile_rows] == expected_keys
    for universe, measure, percentile, count, quantile in quantile_rows:
        values = sizes[universe, measure]
        assert count == len(values)
        assert quantile in values
        assert (
            sum(value < quantile for value in values)
            <= (percentile + 1) * count / 100 + 1
        )
        assert (
            sum(value <= quantile for value in values)
            >= (percentile - 1) * count / 100 - 1
        )


def test_approx_species_reach_is_close_to_exact_costar_count(spark, data_dir):
    exact_by_species = {
        row["species_id"]: row
        for row in run_sql(expected_sql("dim_species"), data_dir).to_pylist()
    }
    estimates = collect_sorted_rows(queries.approx_species_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (species_id, row["film_count"]) for species_id, row in exact_by_species.items()
    )
    assert all(
        is_close(approx_count, exact_by_species[species_id]["costar_count"])
        for species_id, _, approx_count in estimates
    )


def test_weight_model_holdout_error_matches_least_squares(spark, medium_dir):
    predictions_pdf = queries.fit_weight_from_height(spark, medium_dir).toPandas()
    assert (
        np.isfinite(predictions_pdf.predicted_kg) & (predictions_pdf.predicted_kg > 0)
    ).all()
    assert set(predictions_pdf.universe) == {"saga", "creatures"}
    for _, group_pdf in predictions_pdf.groupby("universe"):
        train_pdf = group_pdf[group_pdf.split_name == "train"]
        test_pdf = group_pdf[group_pdf.split_name == "test"]
        baseline_model = np.polynomial.Polynomial.fit(
            np.log(train_pdf.height_cm), np.log(train_pdf.weight_kg), 1
        )
        baseline_error = np.linalg.norm(
            baseline_model(np.log(test_pdf.height_cm)) - np.log(test_pdf.weight_kg)
        )
        assert np.linalg.norm(
            np.log(test_pdf.predicted_kg / test_pdf.weight_kg)
        ) == pytest.approx(baseline_error, rel=1e-4)


def test_model_fit_ignores_test_rows_and_row_order(spark):
    rows = [
        ("law", n, float(n), 3.0 * n**2 * (math.e if n % 5 == 0 else 1))
        for n in range(1, 200)
    ]
    shuffled_dfs = [
        make_df(
            spark, random.Random(num_partitions).sample(rows, 199), ENTITY_SCHEMA
        ).repartition(num_partitions)
        for num_partitions in (1, 7)
    ]
    models = [
        collect_sorted_rows(weights.fit(weights.with_train_test_split(df)))
        for df in shuffled_dfs
    ]
    assert models[0] == models[1]
    assert models[0][0][1:] == pytest.approx((math.log(3), 2, 160, 39, 1), abs=1e-5)


def test_model_handles_constant_height_and_missing_training_data(spark):
    constant_height_rows = [
        ("flat", 1, 9.0, 2.0),
        ("flat", 2, 9.0, 8.0),
        ("flat", 3, 1e19, 0.0),
        ("flat", 4, 0.0, 1.0),
    ]
    split_df = weights.with_train_test_split(
        make_df(
            spark,
            [
                *constant_height_rows,
                ("untrained", 5, 1.0, 1.0),
                ("untrained", 6, 1.0, None),
            ],
            ENTITY_SCHEMA,
        )
    )
    assert collect_sorted_rows(
        weights.predict(split_df, weights.fit(split_df)),
        "entity_id",
        "split_name",
        "predicted_kg",
    ) == [
        (1, "train", pytest.approx(4)),
        (2, "train", pytest.approx(4)),
        (3, "missing", pytest.approx(4)),
        (5, "test", None),
        (6, "missing", None),
    ]
