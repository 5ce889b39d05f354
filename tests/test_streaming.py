"""Tests that streaming jobs match the batch result across restarts, duplicate input and crashes."""

from __future__ import annotations

import random
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lorehouse.expected import expected_sql
from lorehouse.ingest.landing import stream_landing
from lorehouse.sources.store import TableStore
from lorehouse.sources.tables import read_table
from lorehouse.streaming import jobs
from lorehouse.streaming.rolling import IncrementalTable
from tests.awkward_rows import TABLES
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

JOBS = {
    "latest_people": lambda store, planets_df: jobs.PeopleUpsert(store),
    "hourly_landings": lambda store, planets_df: jobs.LandingMonitor(store),
    "character_verdicts": jobs.CharacterChecks,
    "load_raw_tables": lambda store, planets_df: jobs.RawLoad(store),
}


def append_to_landing(spark, landing_dir: Path, rows: list[dict]) -> None:
    make_df(spark, rows, "api_responses").coalesce(1).write.mode("append").parquet(
        str(landing_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_crash_with_unordered_and_duplicate_input(
    spark, store, awkward_dir, tmp_path, monkeypatch, name
):
    landing_dir = tmp_path / "landing"

    def run_job() -> jobs.LandingJob:
        job = JOBS[name](store, read_table(spark, awkward_dir, "raw_planets"))
        job.catch_up(stream_landing(spark, str(landing_dir), files_per_batch=1))
        return job

    rows = random.Random(6).sample(
        TABLES["api_responses"], k=len(TABLES["api_responses"])
    )
    append_to_landing(spark, landing_dir, rows[:20])
    run_job()

    original_publish = TableStore.publish
    call_counter = count()

    def publish_once_and_crash(*args, **kwargs):
        if next(call_counter) == 0:
            original_publish(*args, **kwargs)
        raise OSError("crashed in mid-batch")

    append_to_landing(spark, landing_dir, rows[10:])
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish", publish_once_and_crash)
        with pytest.raises(StreamingQueryException, match="mid-batch"):
            run_job()

    append_to_landing(spark, landing_dir, [])
    assert_matches_sql(run_job().result(), expected_sql(name), awkward_dir)


def test_routes_characters_to_valid_and_quarantine_tables(
    spark, store, small_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    read_table(spark, small_dir, "api_responses").write.parquet(landing_dir)
    job = jobs.CharacterChecks(store, read_table(spark, small_dir, "raw_planets"))
    job.catch_up(stream_landing(spark, landing_dir, files_per_batch=1))
    assert {row.validation_status for row in job.valid.read().collect()} == {"Valid"}
    assert "Valid" not in {
        row.validation_status for row in job.quarantine.read().collect()
    }
    assert_matches_sql(job.result(), expected_sql("character_verdicts"), small_dir)


def test_incremental_table_compacts_small_parts_without_rewriting_large_parts(
    spark, store
):
    table = IncrementalTable(store, "numbers")
    table.add(spark.range(0, 1000, 1, 1), batch_id=0)
    for start in [*range(1000, 1012), 1011]:
        table.add(spark.range(start, start + 1, 1, 1), batch_id=start)
    parts = store.current("numbers").parts
    assert parts["v00000001"] == 1000
    assert len(parts) <= 5
    assert collect_sorted_rows(table.read()) == [(number,) for number in range(1012)]
