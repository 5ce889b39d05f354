"""Check nodes against testing, documentation, naming and directory conventions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arithmetic import percentage, rounded_ratio
from lorehouse.functions.values import is_true
from lorehouse.lineage.dependencies import find_upstream_sources
from lorehouse.lineage.graph import has_text, has_resource_type
from lorehouse.lineage.settings import MAX_DISTANCE
from lorehouse.operators.ordering import ordered_string_agg
from lorehouse.operators.reshape import (
    explode_rule_matches,
    union_by_name,
    union_tables,
    unnest,
)
from lorehouse.sources.scratch import materialize_measured

log = logging.getLogger(__name__)

COVERAGE_MEASURES = ("test_coverage_pct", "documentation_coverage_pct")


def source_locations(nodes: DataFrame) -> DataFrame:
    """Return the qualified table name of each source that declares both a schema and a table."""
    sources_df = nodes.filter(
        has_resource_type("source")
        & F.isnotnull("schema_name")
        & F.isnotnull("table_identifier")
    )
    location = F.concat_ws(".", "database_name", "schema_name", "table_identifier")
    return sources_df.select(location.alias("source_location"), "unique_id")


def find_duplicate_sources(nodes: DataFrame) -> DataFrame:
    """Find database tables declared by more than one source."""
    locations_df = source_locations(nodes)
    tables_df = ordered_string_agg(
        locations_df,
        "source_location",
        "unique_id",
        name="source_ids",
        size="source_count",
    )
    return tables_df.filter(F.col("source_count") > 1)


def tested_models(nodes: DataFrame) -> DataFrame:
    """Return all models with their `test_count` and whether they have a primary key test."""

    def has_test(kind: str) -> Column:
        return F.bool_or(F.col("test_kind") == kind)

    is_tested_key = has_test("unique_combination_of_columns") | (
        has_test("unique") & has_test("not_null") & has_text("column_name")
    )
    test_stats_df = (
        nodes.filter(has_resource_type("test"))
        .groupBy(F.col("subject_id").alias("unique_id"), "column_name")
        .agg(F.count("*").alias("tests"), is_tested_key.alias("proves_key"))
        .groupBy("unique_id")
        .agg(
            F.sum("tests").alias("test_count"),
            F.bool_or("proves_key").alias("has_key_test"),
        )
    )
    return (
        nodes.filter(has_resource_type("model"))
        .join(test_stats_df, "unique_id", "left")
        .fillna({"test_count": 0, "has_key_test": False})
    )


def coverage(nodes: DataFrame) -> DataFrame:
    """Compute model test and documentation coverage per layer and overall (as layer `all`)."""
    counts_df = (
        tested_models(nodes)
        .withColumn("layer", F.explode(F.array("layer", F.lit("all"))))
        .groupBy("layer")
        .agg(
            F.count("*").alias("total_models"),
            F.sum("test_count").alias("total_tests"),
            F.count_if(F.col("test_count") > 0).alias("tested_models"),
            F.count_if("is_described").alias("documented_models"),
        )
    )
    return counts_df.withColumns(
        {
            "test_coverage_pct": percentage("tested_models", "total_models", 2),
            "documentation_coverage_pct": percentage(
                "documented_models", "total_models", 2
            ),
            "test_to_model_ratio": rounded_ratio("total_tests", "total_models", 4),
        }
    )


def check_coverage(nodes: DataFrame, target_pct: float = 100) -> DataFrame:
    """Return `coverage`, logging a warning for each overall percentage below the target."""
    overall_metrics = {
        name: F.max(F.when(F.col("layer") == "all", F.col(name)))
        for name in COVERAGE_MEASURES
    }
    coverage_df, percentages = materialize_measured(coverage(nodes), **overall_metrics)
    for name, actual_pct in percentages.items():
        if actual_pct is not None and actual_pct < target_pct:
            log.warning(
                "%s is %.2f, below the target of %s", name, actual_pct, target_pct
            )
    return coverage_df


def column_coverage(nodes: DataFrame) -> DataFrame:
    """Report documentation and test coverage for each model column that is documented or tested."""
    models_df = nodes.filter(has_resource_type("model"))
    documented_df = unnest(models_df, "column_docs", "doc", "unique_id").select(
        "unique_id",
        F.col("doc.name").alias("column_name"),
        has_text("doc.description").alias("is_described"),
    )
    tested_df = nodes.filter(has_resource_type("test")).select(
        F.col("subject_id").alias("unique_id"), "column_name", "test_kind"
    )
    is_test = F.isnull("is_described")
    test_kind = F.col("test_kind")
    return (
        union_by_name([documented_df, tested_df])
        .filter(has_text("column_name"))
        .groupBy("unique_id", "column_name")
        .agg(
            is_true(F.bool_or("is_described")).alias("is_described"),
            F.count_if(is_test).alias("test_count"),
            is_true(
                F.bool_or(test_kind == "unique") & F.bool_or(test_kind == "not_null")
            ).alias("is_tested_key"),
        )
        .join(models_df, "unique_id", "left_semi")
    )


def find_model_gaps(nodes: DataFrame) -> DataFrame:
    """Find models missing a primary key test or layer prefix, and public models missing a contract or documentation."""
    is_public = F.col("access_level") == "public"
    columns_described = (F.size("column_docs") > 0) & F.forall(
        "column_docs", lambda doc: has_text(doc["description"])
    )
    rules = {
        "missing_key_test": ~F.col("has_key_test"),
        "bad_prefix": F.isnull("prefix_layer"),
        "public_without_contract": is_public & ~is_true("is_contract_enforced"),
        "public_undocumented": is_public
        & ~is_true(F.col("is_described") & columns_described),
    }
    return explode_rule_matches(
        tested_models(nodes), rules, "rule_name", "unique_id", "test_count"
    )


def find_misplaced_files(
    nodes: DataFrame, edges: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find sources, models and tests in the wrong folder, and suggest a path for each."""
    nodes_with_paths = nodes.filter(F.isnotnull("file_path"))
    layer = F.col("layer")
    directory = F.col("directory_path")

    def select_suggested_path(df: DataFrame, path: Column) -> DataFrame:
        return df.select("unique_id", path.alias("suggested_path"))

    def find_outside_source_folder(df: DataFrame) -> DataFrame:
        path = F.concat_ws("/", F.lit("models/staging"), "source_name", "file_name")
        return select_suggested_path(
            df.filter(~directory.contains(F.col("source_name"))), path
        )

    upstream_sources_df = find_upstream_sources(
        nodes, edges, layer == "staging", max_distance
    )
    staging_sources_df = upstream_sources_df.select(
        F.col("origin").alias("unique_id"), "source_name"
    ).distinct()
    model_dirs_df = nodes_with_paths.filter(has_resource_type("model")).select(
        F.col("unique_id").alias("subject_id"), directory.alias("home")
    )
    tests_df = nodes_with_paths.filter(
        has_resource_type("test") & F.isnotnull("test_kind")
    ).join(model_dirs_df, "subject_id")
    layer_path = F.when(
        layer != "other", F.concat_ws("/.../", F.lit("models"), layer, "file_name")
    )
    return union_tables(
        {
            "source_folder": find_outside_source_folder(
                nodes_with_paths.filter(has_resource_type("source"))
            ),
            "staging_folder": find_outside_source_folder(
                staging_sources_df.join(
                    nodes_with_paths.drop("source_name"), "unique_id"
                )
            ),
            "layer_folder": select_suggested_path(
                nodes_with_paths.filter(F.col("folder_layer") != layer), layer_path
            ),
            "test_folder": select_suggested_path(
                tests_df.filter(directory != F.col("home")), F.col("home")
            ),
        },
        source_column="rule_name",
    )
