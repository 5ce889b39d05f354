"""Extract records from each source's response envelope.

Record fields are stored as a string-to-string map because the schema varies between pulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.arrays import evaluate_once
from lorehouse.functions.documents import (
    has_escaped_numbers,
    read_json,
    escape_numbers,
    unescape_numbers,
)
from lorehouse.functions.rules import contains_any, translate
from lorehouse.functions.values import whole_number
from lorehouse.operators.merge import deduplicate

_FIELDS_TYPE = "map<string,string>"

# After parsing, the string "[1]" and the array [1] are indistinguishable. Where the difference matters,
# string values that start with a bracket are prefixed with a Unicode noncharacter before the body is parsed.
_TAG = chr(0xFDD0)
_BRACKET_STARTS = ('"[', '"{', r'"\u00')
_BRACKET_STRING = r'(?<!\\)"(?=[\[{]|\\u00[57][bB])(?!(?:[^"\\]++|\\.)*+"\s*:)'
_TAGGED = rf'(?<=\A|"){_TAG}(?=[\[{{])'


def _record_struct(id_text: Column, fields: Column) -> Column:
    return F.struct(id_text.alias("id_text"), fields.alias("fields"))


def _parse_saga_records() -> Column:
    entry_schema = f"struct<uid:string,properties:{_FIELDS_TYPE}>"
    body = F.col("body")
    may_be_list = body.contains("[") & body.rlike(r'"result"\s*:\s*\[')
    list_result = F.when(
        may_be_list,
        read_json("body", f"struct<result:array<{entry_schema}>>")["result"],
    )
    single_result = F.array(
        read_json("body", f"struct<result:{entry_schema}>")["result"]
    )
    return F.coalesce(list_result, single_result).cast(
        f"array<struct<id_text:string,fields:{_FIELDS_TYPE}>>"
    )


def _parse_creature_records() -> Column:
    return F.array(
        evaluate_once(
            read_json("body", _FIELDS_TYPE),
            lambda fields: _record_struct(fields["id"], fields),
        )
    )


def _parse_card_records() -> Column:
    data = read_json("body", f"struct<data:array<{_FIELDS_TYPE}>>")["data"]
    return F.transform(
        data,
        lambda fields: _record_struct(F.coalesce(fields["id"], fields["code"]), fields),
    )


_ENVELOPE_PARSERS = {
    "saga": _parse_saga_records,
    "creatures": _parse_creature_records,
    "cards": _parse_card_records,
}


def parse_envelope(source: str | None = None) -> Column:
    """Parse `body` into an array of (`id_text`, `fields`) structs; `fields` is null for non-record entries."""
    if source:
        return _ENVELOPE_PARSERS[source]()
    return translate(
        "api_source", {name: parser() for name, parser in _ENVELOPE_PARSERS.items()}
    )


def filter_successful_responses(responses: DataFrame, kind: str = "data") -> DataFrame:
    """Return responses of the given kind with HTTP status 200."""
    return responses.filter((F.col("http_status") == 200) & (F.col("kind") == kind))


def records(
    responses: DataFrame, source: str | None = None, endpoint: str | None = None
) -> DataFrame:
    """Return one row per record: the response columns, `place` (position in the body), `id_text`, `id` and `fields`.

    Records are not deduplicated, so a response delivered twice yields its records twice.
    """
    filtered_df = filter_successful_responses(responses)
    for column, filter_value in (("api_source", source), ("endpoint", endpoint)):
        if filter_value:
            filtered_df = filtered_df.filter(F.col(column) == filter_value)
    body = F.col("body")
    escaped_df = filtered_df.withColumn("body", escape_numbers(body)).withColumn(
        "shielded", has_escaped_numbers(body)
    )
    entries_df = escaped_df.select(
        "*", F.posexplode_outer(parse_envelope(source)).alias("place", "entry")
    )
    unescaped_fields = F.transform_values(
        "entry.fields", lambda _, value: unescape_numbers(value)
    )
    return (
        entries_df.filter(F.isnotnull("entry.fields"))
        .withColumns(
            {
                "id_text": unescape_numbers(F.col("entry.id_text")),
                "fields": F.when(F.col("shielded"), unescaped_fields).otherwise(
                    F.col("entry.fields")
                ),
                "id": whole_number("entry.id_text"),
            }
        )
        .drop("body", "shielded", "entry")
    )


def field(name: str) -> Column:
    """Return the named record field as a string column."""
    return F.col("fields")[name].alias(name)


def extract_tagged_records(
    responses: DataFrame, source: str | None = None, endpoint: str | None = None
) -> DataFrame:
    """Return `records` with strings that resemble nested JSON tagged. Read values with `is_nested` and `untag_value`."""
    body = F.col("body")
    tagged_body = F.when(
        contains_any(body, *_BRACKET_STARTS),
        F.regexp_replace(body, _BRACKET_STRING, f'"{_TAG}'),
    )
    return records(
        responses.withColumn("body", tagged_body.otherwise(body)), source, endpoint
    )


def is_nested(value: Column) -> Column:
    """Check whether a value from `extract_tagged_records` is an array or object; null for JSON null."""
    return value.startswith("[") | value.startswith("{")


def untag_value(value: Column) -> Column:
    """Remove the tags added by `extract_tagged_records`, restoring the source text."""
    return F.when(value.contains(_TAG), F.regexp_replace(value, _TAGGED, "")).otherwise(
        value
    )


def table_name() -> Column:
    """Return the name of the raw table that a record belongs to."""
    return F.concat_ws("_", "api_source", "endpoint").alias("table_name")


def get_latest_records(df: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate by key, keeping the first record from the latest pull that contains the key."""
    return deduplicate(df, key_columns, [F.desc("pull_no"), "response_id", "place"])


def select_record_versions(records_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep records with a numeric id, selecting the given columns and those that `get_latest_records` needs."""
    return records_df.filter(F.isnotnull("id")).select(
        "id", *columns, "pull_no", "response_id", "place"
    )
