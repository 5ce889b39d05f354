"""Intermediate data stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the application's own folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lorehouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lorehouse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, by default in the same session.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect the named aggregates as observed metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get
