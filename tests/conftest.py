from __future__ import annotations

import os
from pathlib import Path

import pytest

from lorehouse.session import ROWS_PER_TASK_SETTING, get_session
from lorehouse.sources.store import TableStore
from tests.awkward_rows import TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic a cluster.

    The session time zone has a half-hour UTC offset to verify that results are time zone independent.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=[100_000, 7], ids=["whole_groups", "split_groups"])
def any_task_size(request, spark):
    """Run a test twice: with the usual rows-per-task limit, and with one low enough to force group splitting."""
    spark.conf.set(ROWS_PER_TASK_SETTING, request.param)
    yield request.param
    spark.conf.unset(ROWS_PER_TASK_SETTING)
