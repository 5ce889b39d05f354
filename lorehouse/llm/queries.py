"""Corpus jobs that run on a directory of tables with production settings. Each returns a report on all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.llm.contamination import find_benchmark_items
from lorehouse.llm.near_duplicates import find_near_duplicate_groups
from lorehouse.llm.packing import count_groups, pack_sequences
from lorehouse.llm.quality import evaluate_quality, build_language_profiles
from lorehouse.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from lorehouse.llm.substrings import strip_repeated_passages
from lorehouse.llm.tables import read_documents, read_table
from lorehouse.llm.token_counts import count_tokens
from lorehouse.llm.token_files import read_sequences, write_token_shards
from lorehouse.llm.tokens import Vocabulary, tokenize_and_chunk
from lorehouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lorehouse.llm.urls import (
    UrlRule,
    fit_segmenter,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from lorehouse.llm.words import null_to_empty, normalize_whitespace
from lorehouse.sources.scratch import new_scratch_path

SEQUENCE_LENGTH = 2048
SHORT_CONTEXT = 512
SHARDS = 8

# Token ids: the separator between packed documents, and the vocabulary's end-of-text token used in token files.
SEPARATOR_ID = 0
END_OF_TEXT_ID = 50256

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents outside the holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with a checksum of its token ids."""
    vocabulary = Vocabulary.load(docs.sparkSession)
    chunks = tokenize_and_chunk(
        docs, vocabulary, SEQUENCE_LENGTH, SEPARATOR_ID, short_piece_first=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining text."""
    deduplicated = strip_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds `SHORT_CONTEXT` tokens."""
    counts = count_tokens(read_documents(spark, data_dir), Vocabulary.load(spark))
    return counts.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SHORT_CONTEXT).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and report the position of each document chunk."""
    docs = read_documents(spark, data_dir)
    return pack_sequences(
        build_training_pieces(docs).drop("ids"), SEQUENCE_LENGTH, count_groups(docs)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed. The segmenter and the classifier are fitted on all pages."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = fit_segmenter(
        pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    )
    classified = classify_urls(
        pages, fit_url_model(label_by_keywords(pages, segmenter), segmenter), URL_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
        F.array_join("host_words", " ").alias("host_words"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items, and closest match."""
    matches = find_benchmark_items(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest = F.array_min(
        F.arrays_zip(
            F.col("matches.n_edits").alias("edits"),
            F.col("matches.item_id").alias("item"),
        )
    )
    return matches.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        closest["item"].alias("closest_item"),
        closest["edits"].alias("n_edits"),
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files to the shared scratch directory and read all sequences back."""
    docs = read_documents(spark, data_dir)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_shards(
        docs, output_dir, Vocabulary.load(spark), END_OF_TEXT_ID, SEQUENCE_LENGTH
    )
    return read_sequences(spark, output_dir)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, keyed by `doc_id`, and its shard if one more shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, "doc_id", uniform_shard_weights(SHARDS))
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", uniform_shard_weights(SHARDS + 1))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, language profile distances, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(docs, build_language_profiles(docs))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance",
    )


def _text_bytes() -> Column:
    return F.octet_length(null_to_empty("text")).cast("bigint")
