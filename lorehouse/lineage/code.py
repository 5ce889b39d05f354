"""Static analysis of model SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arrays import evaluate_once, sorted_distinct
from lorehouse.functions.rules import classify_by_value
from lorehouse.lineage.graph import has_resource_type
from lorehouse.operators.reshape import unnest

# The weight that each occurrence of a keyword adds to a model's complexity score.
KEYWORDS_BY_WEIGHT = {
    0.1: ["and", "or"],
    0.5: ["when"],
    1: [
        "coalesce",
        "distinct",
        "greatest",
        "least",
        "group",
        "join",
        "order",
        "select",
        "where",
    ],
    2: ["having"],
    3: ["flatten", "unnest", "pivot", "qualify", "partition by"],
}

# Regex fragments for a hard-coded table reference: qualified or quoted identifiers, or a template variable.
_WORD = r"[\p{L}\p{N}_]"
_NAME = rf"{_WORD}++(?:-{_WORD}++)?"
_OPENING = r"""['"`\[]"""
_CLOSING = r"""['"`\]]"""
_PART = rf"{_OPENING}?{_NAME}{_CLOSING}?"
_TABLE = rf"(?:{_PART}(?:\.{_PART}){{1,2}}|{_OPENING}(?!{_WORD}{_CLOSING}){_NAME}{_CLOSING})(?!\S)"
_ARGUMENT = r"""\s*+(?:'[^'")]++'|"[^'")]++"|[^'"(),]++)\s*+"""
_VARIABLE = rf"\{{\{{\s*var\s*\({_ARGUMENT}(?:,{_ARGUMENT})?\)\s*\}}\}}"

# Matches a hard-coded table reference after FROM or JOIN, excluding IS DISTINCT FROM.
DIRECT_READ = rf"(?i)(?:from|join)(?<!distinct\s....)\s++(?=({_TABLE}|{_VARIABLE}))"


def _code() -> Column:
    return F.coalesce("raw_code", F.lit(""))


def _strip_comments() -> Column:
    return F.regexp_replace(_code(), r"--[^\n]*", "")


def compute_complexity(
    nodes: DataFrame, keywords: Mapping[float, Sequence[str]] = KEYWORDS_BY_WEIGHT
) -> DataFrame:
    """Compute each model's line count and total keyword weight, matching all keywords in a single scan."""
    keyword_pattern = "|".join(
        re.escape(word) for words in keywords.values() for word in words
    )
    matches = F.regexp_extract_all(
        _strip_comments(),
        F.lit(rf"(?i)(?<!{_WORD})(?:{keyword_pattern})(?=[ \t\r\n(])"),
        0,
    )
    # Sum the weights as integer thousandths to avoid floating-point error.
    keywords_by_score = {
        round(weight * 1000): words for weight, words in keywords.items()
    }
    total_score = F.aggregate(
        matches,
        F.lit(0).cast("bigint"),
        lambda acc, word: acc + classify_by_value(F.lower(word), keywords_by_score),
    )
    newline_count = F.octet_length(_code()) - F.octet_length(
        F.replace(_code(), F.lit("\n"))
    )
    return nodes.filter(has_resource_type("model")).select(
        "unique_id",
        (newline_count + 1).cast("bigint").alias("number_lines"),
        (total_score / 1000).alias("sql_complexity"),
    )


def hard_coded_references(nodes: DataFrame) -> DataFrame:
    """Find models with hard-coded table references, which hide dependencies from the graph."""

    def summarize_references(references: Column) -> Column:
        count = F.size(references).cast("bigint").alias("reference_count")
        return F.when(
            F.size(references) > 0,
            F.struct(
                count, F.array_join(references, ", ").alias("hard_coded_references")
            ),
        )

    references = sorted_distinct(
        F.regexp_extract_all(_strip_comments(), F.lit(DIRECT_READ), 1)
    )
    findings_df = unnest(
        nodes.filter(has_resource_type("model")),
        F.array(evaluate_once(references, summarize_references)),
        "found",
        "unique_id",
    )
    return findings_df.select("unique_id", "found.*")
