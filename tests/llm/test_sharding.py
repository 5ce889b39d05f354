"""Test rendezvous hashing: weighted distribution, stability under resharding and contiguous slots."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lorehouse.llm import queries
from lorehouse.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_rows

NUM_KEYS = 90_000


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = collect_sorted_rows(
        spark.range(NUM_KEYS).groupBy(shard_for_key("id", {3: 1, 7: 2, 20: 6})).count()
    )
    assert dict(counts) == pytest.approx(
        {3: NUM_KEYS / 9, 7: NUM_KEYS * 2 / 9, 20: NUM_KEYS * 6 / 9}, rel=0.03
    )


def test_resharding_moves_records_only_to_added_or_from_removed_shard(spark):
    scale_out_moves_df = find_moved_records(
        spark.range(NUM_KEYS), "id", uniform_shard_weights(8), uniform_shard_weights(9)
    )
    assert dict(
        collect_sorted_rows(scale_out_moves_df.groupBy("to_shard").count())
    ) == pytest.approx({8: NUM_KEYS / 9}, rel=0.03)
    scale_in_moves_df = find_moved_records(
        spark.range(NUM_KEYS), "id", uniform_shard_weights(3), {0: 1, 2: 1}
    )
    assert collect_sorted_rows(scale_in_moves_df.select("from_shard").distinct()) == [
        (1,)
    ]


def test_slots_are_contiguous_with_hot_key_and_edge_case_rows(spark, any_task_size):
    rows = [
        *[(doc_id, "text") for doc_id in range(200)],
        *[(7, "copy")] * 100,
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumn("slot", F.lit("clash"))
    assignments = assign_shards(docs_df, "doc_id", uniform_shard_weights(4)).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in assignments}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard, size in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(size)
        )


def test_written_shards_contain_every_record(spark, tmp_path):
    write_shards(
        spark.range(100), "id", uniform_shard_weights(3), str(tmp_path / "shards")
    )
    expected_df = spark.range(100).withColumn(
        "shard", shard_for_key("id", uniform_shard_weights(3))
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("weights", [{}, {0: 1, 1: 0}])
def test_rejects_empty_or_non_positive_weights(weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("id", weights)


def test_sample_corpus_records_move_only_to_added_shard(spark, small_dir):
    assignments = collect_sorted_rows(
        queries.shard_assignments(spark, small_dir), "shard", "grown_shard"
    )
    assert {shard for shard, _ in assignments} == set(range(8))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {8}
