"""Tests for table storage: snapshot isolation and intermediate data in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lorehouse.sources.files import HadoopDirectory
from lorehouse.sources.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from lorehouse.sources.tables import repartition_small_input
from tests.support import get_physical_plan, collect_sorted_rows


def test_reader_keeps_its_snapshot_after_overwrite(spark, store):
    before_df = store.save("numbers", spark.range(2))
    after_df = store.save("numbers", spark.range(5, 6))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(0,), (1,)],
        [(5,)],
    )
    assert [Path(path).name for path in store.superseded("numbers")] == ["v00000001"]


def test_failed_and_unpublished_writes_are_invisible(spark, store):
    store.write("numbers", spark.range(1))
    fail_on_last_row = F.when(F.col("id") < 8, 1).otherwise(F.raise_error("stop"))
    with pytest.raises(SparkRuntimeException):
        store.write("numbers", spark.range(9).select(fail_on_last_row.alias("id")))
    store.draft("numbers", spark.range(7))
    store.draft("other", spark.range(7))
    assert store.tables() == ["numbers"]
    assert collect_sorted_rows(store.read("numbers")) == [(0,)]
    with pytest.raises(LookupError, match="other"):
        store.read("other")


def test_task_retries_do_not_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    snapshot = store.write(
        "numbers",
        spark.range(0, 30_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint"),
    )
    assert snapshot.row_count == 30_000
    assert collect_sorted_rows(store.read(snapshot)) == [
        (number,) for number in range(30_000)
    ]


def test_table_name_cannot_cause_path_traversal(spark, store, tmp_path):
    name = "../odd name*"
    assert collect_sorted_rows(store.save(name, spark.range(1))) == [(0,)]
    assert store.tables() == [name]
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create_json("a.json", ["é"])
    with pytest.raises(FileExistsError):
        directory.create_json("a.json", [])
    assert directory.read_json("a.json") == ["é"]


def test_materialize_writes_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(session, "step")


def test_repartitions_only_scans_with_few_files(spark):
    parallelism = spark.sparkContext.defaultParallelism
    if parallelism < 2:
        pytest.skip("a single core has nothing to spread over")
    hashes_df = spark.range(0, 100_000, 1, parallelism).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    assert "Exchange" in get_physical_plan(
        repartition_small_input(materialize(hashes_df.coalesce(1)))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(materialize(hashes_df))
    )
