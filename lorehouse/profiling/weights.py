"""Impute missing weights from heights with one power-law model per universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import clamp, or_zero, safe_divide
from lorehouse.functions.rules import first_match
from lorehouse.operators.joins import join_dimension

# Entities whose id is a multiple of this value are held out as the test set.
HOLDOUT_MODULUS = 5

# Bound on the absolute log weight, so that exp() returns a positive, finite double.
LOG_LIMIT = 700


def with_train_test_split(entities: DataFrame) -> DataFrame:
    """Keep entities with a positive height and label each as train, test or missing (null or zero weight)."""
    split_rules = [
        (or_zero("weight_kg") == 0, "missing"),
        (F.col("entity_id") % HOLDOUT_MODULUS == 0, "test"),
    ]
    return entities.filter(F.col("height_cm") > 0).select(
        "universe",
        "entity_id",
        "height_cm",
        "weight_kg",
        first_match(split_rules, "train").alias("split_name"),
    )


def _compute_moments(split_df: DataFrame) -> DataFrame:
    """Compute the means of x, y and their products per universe, as `train` and `test` structs.

    x is the log height and y the log weight. Sums use fixed-point decimals so that results do not
    depend on task completion order. Identical (height, weight) pairs are pre-aggregated into counts.
    """
    x, y = (
        F.ln(measure).cast("decimal(9,7)") for measure in ("height_cm", "weight_kg")
    )
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    row_count = F.col("count").cast("decimal(15,0)")
    means = [
        (F.sum(term * row_count).cast("double") / F.sum("count")).alias(name)
        for name, term in terms.items()
    ]
    return (
        split_df.filter(F.col("split_name") != "missing")
        .groupBy("universe", "split_name", "height_cm", "weight_kg")
        .count()
        .groupBy("universe", "split_name")
        .agg(
            F.struct(
                F.sum("count").alias("rows"),
                (F.min(x) < F.max(x)).alias("x_varies"),
                *means,
            ).alias("moments")
        )
        .groupBy("universe")
        .agg(
            *[
                F.max(F.when(F.col("split_name") == split, F.col("moments"))).alias(
                    split
                )
                for split in ("train", "test")
            ]
        )
    )


def fit(split_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log weight on log height per universe, and compute its test RMSE.

    The coefficients and the error are both derived from the moments, so the input is scanned once.
    """
    train, test = F.col("train"), F.col("test")
    ols_slope = safe_divide(
        train["xy"] - train["x"] * train["y"], train["xx"] - train["x"] ** 2
    )
    slope = or_zero(F.when(train["x_varies"], ols_slope))
    intercept = train["y"] - slope * train["x"]

    # Expand the mean squared error, mean((intercept + slope * x - y)^2), in terms of the moments.
    squared_terms = intercept**2 + slope**2 * test["xx"] + test["yy"]
    cross_terms = (
        intercept * slope * test["x"] - intercept * test["y"] - slope * test["xy"]
    )
    moments = _compute_moments(split_df).filter(train.isNotNull())
    return moments.select(
        "universe",
        intercept.alias("intercept"),
        slope.alias("slope"),
        train["rows"].alias("train_rows"),
        or_zero(test["rows"]).alias("test_rows"),
        F.sqrt(F.abs(squared_terms + 2 * cross_terms)).alias("test_log_error"),
    )


def predict(split_df: DataFrame, models: DataFrame) -> DataFrame:
    """Add `predicted_kg`, which is null for universes without a model."""
    log_weight = F.col("intercept") + F.col("slope") * F.ln("height_cm")
    predicted = F.exp(clamp(log_weight, -LOG_LIMIT, LOG_LIMIT)).alias("predicted_kg")
    return join_dimension(split_df, models, "universe").select(
        *split_df.columns, predicted
    )
