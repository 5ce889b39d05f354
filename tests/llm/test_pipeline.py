"""Test the pipeline end to end, and every job on empty tables. The toxic texts are synthetic."""

from __future__ import annotations

import inspect
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from lorehouse.llm import queries
from lorehouse.llm.steps import store
from lorehouse.llm.tables import SCHEMAS, read_documents, read_table
from lorehouse.sources.tables import get_table_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edited, generate_words, text_of
from tests.support import make_df, get_physical_plan, collect_sorted_rows

JOBS = [
    job
    for _, job in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
]


def write_corpus(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            get_table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_single_file_corpus_is_repartitioned_without_changing_rows(spark, medium_dir):
    repartitioned_df = read_documents(spark, medium_dir)
    assert "Exchange" in get_physical_plan(repartitioned_df)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(
        read_table(spark, medium_dir, "documents")
    )


def test_multi_file_corpus_is_read_without_shuffle(spark, medium_dir, tmp_path):
    read_documents(spark, medium_dir).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    assert "Exchange" not in get_physical_plan(read_documents(spark, str(tmp_path)))


def test_each_stage_changes_only_targeted_documents(spark, tmp_path, library_ids):
    passage = generate_words("passage", 50)
    benchmark_item = generate_words("item", 20)
    texts = {doc_id: generate_words(doc_id, 100) for doc_id in range(100)}
    for doc_id in range(30):
        texts[doc_id][50:50] = [".", "blockhead", "."]
    texts[31] = edited(texts[30], 1, "copy")
    texts[40], texts[41], texts[42] = texts[40] + passage, passage + texts[41], passage
    texts[50] += benchmark_item
    rows = [
        *[(doc_id, text_of(words)) for doc_id, words in texts.items()],
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, 1, int(doc_id < 30)) for doc_id in range(5, 100)]
    data_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, text_of(benchmark_item))]
    )

    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(30), [31], [42], [50]], strict=False
    ):
        result_df, expected_ids = store(
            stage(spark, docs_df, data_dir)
        ), expected_ids - set(dropped_ids)
        assert result_df.dtypes == docs_df.dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
        } == expected_ids
        docs_df = result_df
    assert docs_df.count() == 100 - 33 + len(set(EDGE_CASE_ROWS))
    deduplicated_text = text_of(generate_words(41, 100))
    assert collect_sorted_rows(docs_df.filter("doc_id = 41"), "text", "n_chars") == [
        (deduplicated_text, len(deduplicated_text))
    ]

    packed = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    expected = [
        [*library_ids(text), 0] for (text,) in collect_sorted_rows(docs_df, "text")
    ]
    assert sorted(
        np.frombuffer(chunk.ids, "<u4").tolist() for chunk in packed
    ) == sorted(expected)
