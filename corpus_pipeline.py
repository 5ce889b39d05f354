"""Preprocess raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication never retains a toxic copy. Near-duplicate
documents are removed before repeated passages; otherwise the shared text would be stripped from
every copy. Benchmark decontamination runs on the final training text, which is then packed.

Each stage takes the session, the previous stage's output and the input table directory. Its result is
written to shared storage and read back, which limits recomputation after executor loss to part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.llm.contamination import drop_contaminated
from lorehouse.llm.near_duplicates import drop_near_duplicates
from lorehouse.llm.packing import count_groups, pack_sequences
from lorehouse.llm.queries import (
    SEQUENCE_LENGTH,
    train_toxicity_model,
    build_training_pieces,
)
from lorehouse.llm.steps import store
from lorehouse.llm.substrings import drop_repeated_passages
from lorehouse.llm.tables import read_documents, read_table
from lorehouse.llm.toxicity import drop_toxic
from lorehouse.session import get_session


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled subset of `docs`. Keep empty and null texts."""
    return drop_toxic(docs, train_toxicity_model(docs, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts with no words are retained."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute `n_chars`. Drop a document only if all its words are removed."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep empty and null texts."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, sequence and offset. Empty text yields one token."""
    return pack_sequences(
        build_training_pieces(docs), SEQUENCE_LENGTH, count_groups(docs)
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the packed chunks."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline as a job: `spark-submit corpus_pipeline.py <tables> <output>`."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
