"""Extract record IDs from API links."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.documents import JSON_STRING, string_elements

# Base URL of each source that uses links.
API_ROOTS = {
    "saga": "https://saga.example/api/",
    "creatures": "https://creatures.example/api/",
}

# Sources whose links may have trailing slashes. For other sources, such a link does not identify a record.
TRAILING_SLASH_SOURCES = ("creatures",)


def extract_link_id(text: Column, source: str) -> Column:
    """Return the last path segment of a link to the `source` API. Other text is returned unchanged."""
    is_link = text.startswith(API_ROOTS[source])
    if source in TRAILING_SLASH_SOURCES:
        return F.when(
            is_link, F.substring_index(F.rtrim(text, F.lit("/")), "/", -1)
        ).otherwise(text)
    return F.when(
        is_link & ~text.endswith("/"), F.substring_index(text, "/", -1)
    ).otherwise(text)


def extract_link_ids(column: str, source: str) -> Column:
    """Return a JSON array's strings in order, with links replaced by IDs. Non-array input yields an empty array."""
    return F.transform(
        string_elements(column), lambda text: extract_link_id(text, source)
    )


def replace_links_with_ids(json_array: Column, source: str) -> Column:
    """Replace the top-level links in a compact JSON array with their IDs. Nested links are unchanged."""
    segment_pattern = r'(?:[^"\\/]++|\\.)'
    suffix_pattern = "/*" if source in TRAILING_SLASH_SOURCES else ""
    link_pattern = rf'(?<=[\[,])"(?={re.escape(API_ROOTS[source])})(?:{segment_pattern}*+/(?!/*"))*+({segment_pattern}++){suffix_pattern}"(?=[\],])'

    def replace_links(text: Column) -> Column:
        return F.regexp_replace(text, link_pattern, '"$1"')

    def append_chunk(acc: Column, chunk: Column) -> Column:
        text = F.concat(
            acc["text"],
            F.when(acc["depth"] == 1, replace_links(chunk)).otherwise(chunk),
        )
        depth = acc["depth"] + F.when(chunk.endswith("["), 1).otherwise(-1)
        return F.struct(
            F.left(text, F.length(text) - 1).alias("text"), depth.alias("depth")
        )

    # Only input with nested arrays is scanned in chunks. Each chunk runs from one bracket to the next, inclusive.
    chunks = F.regexp_extract_all(
        json_array, F.lit(rf'(?=(.((?:[^"\[\]]++|{JSON_STRING})*+).)).\2'), 1
    )
    initial_state = F.struct(F.lit("").alias("text"), F.lit(1).alias("depth"))
    nested_result = F.concat(
        F.aggregate(chunks, initial_state, append_chunk)["text"], F.lit("]")
    )
    return F.when(F.locate("[", json_array, 2) > 0, nested_result).otherwise(
        replace_links(json_array)
    )
