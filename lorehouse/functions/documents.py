"""JSON parsing that enforces strict syntax but tolerates schema mismatches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.values import quote_identifier, whole_number

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# Sentinel key that ends the wrapper object. It is random so that input cannot forge the end of the wrapper.
_FRAME_END = uuid.uuid4().hex

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches through the next decimal fraction that is outside a string and has no exponent.
_UP_TO_FRACTION = rf'\G(?:[^".]++|{JSON_STRING}|\.\d++[eE])*+\.\d++'

# Captures the text before the next number that is not a plain integer, and the number itself.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_UP_TO_UNSAFE_NUMBER = rf'\G((?:[^"\d-]++|{JSON_STRING}|(?:0|-?[1-9]\d*+)(?![.eE]))*+)({_NUMBER})(?=\s*+[,\]}}])'

# A Unicode noncharacter that tags strings as escaped numbers.
_NUMBER_TAG = chr(0xFDD1)


def _bind_parsed_sql(parse_sql: str, result_sql: str) -> str:
    """Build SQL that evaluates `parse_sql` once and binds it to `parsed` in `result_sql`. See `arrays.evaluate_once`."""
    return f"aggregate(array(), {parse_sql}, (parsed, _) -> parsed, parsed -> {result_sql})"


def read_json(column: str, schema: str) -> Column:
    """Parse one JSON value, returning null for malformed input or a top-level type mismatch.

    Declare leaf fields as `string` to get a string's content or the JSON text of any other value, and
    booleans as `variant` for `json_flag`. A mismatched nested value becomes null without affecting its siblings.
    """
    # `from_json` ignores trailing text and treats an object as a single-element array. Wrapping the input detects
    # both cases, as well as input that closes the enclosing array early, which changes the wrapper's two keys.
    wrapped_sql = f"""concat('{{"frame":{{"values":[', {quote_identifier(column)}, '],"{_FRAME_END}":[]}}}}')"""
    wrapper_schema = f"struct<frame:map<string,array<{schema}>>,misfit:string>"
    wrapper_check_sql = (
        f"size(parsed.frame) = 2 AND map_contains_key(parsed.frame, '{_FRAME_END}')"
    )
    unwrap_sql = f"IF({wrapper_check_sql} AND size(parsed.frame['values']) = 1, get(parsed.frame['values'], 0), NULL)"

    # `from_json` also discards an entire array if one element has the wrong type. These rare documents are reparsed
    # as variants, which are cast per element. Appending an exponent stops a variant from formatting 3.0 as 3.
    variant_sql = (
        f"try_parse_json(regexp_replace({wrapped_sql}, r'{_UP_TO_FRACTION}', '$0e0'))"
    )
    fallback_sql = _bind_parsed_sql(
        f"try_variant_get({variant_sql}, '$', '{wrapper_schema}')", unwrap_sql
    )
    result_sql = f"IF(parsed.misfit IS NULL, {unwrap_sql}, {fallback_sql})"
    options_sql = ", ".join(
        f"'{name}', '{setting}'" for name, setting in _OPTIONS.items()
    )
    return F.expr(
        _bind_parsed_sql(
            f"from_json({wrapped_sql}, '{wrapper_schema}', map({options_sql}))",
            result_sql,
        )
    )


def escape_numbers(json_text: Column) -> Column:
    """Replace JSON numbers that a parser would reformat, such as `1.50` or `0.0001`, with tagged strings.

    Apply `unescape_numbers` to the parsed values to restore the original formatting.
    """
    return F.regexp_replace(json_text, _UP_TO_UNSAFE_NUMBER, f'$1"{_NUMBER_TAG}$2"')


def has_escaped_numbers(text: Column) -> Column:
    """Return whether `unescape_numbers` would change the text."""
    return text.contains(_NUMBER_TAG)


def unescape_numbers(text: Column) -> Column:
    """Restore the original number literals in a value parsed from `escape_numbers` output."""
    tagged_pattern = f"{_NUMBER_TAG}({_NUMBER})"
    unescaped = F.regexp_replace(
        text, rf'\A{tagged_pattern}\z|"{tagged_pattern}"', "$1$2"
    )
    return F.when(has_escaped_numbers(text), unescaped).otherwise(text)


def read_list(column: str, element: str = "string") -> Column:
    """Parse a JSON array of type `element`. Null, malformed or non-array input yields an empty array."""
    return F.coalesce(read_json(column, f"array<{element}>"), F.array())


def string_elements(column: str) -> Column:
    """Return the string elements of a JSON array, preserving order."""
    strings = F.filter(
        read_list(column, "variant"),
        lambda element: F.schema_of_variant(element) == "STRING",
    )
    return strings.cast("array<string>")


def parse_distinct_ids(id_strings: Column | str) -> Column:
    """Parse an array of ID strings into distinct non-negative integers, dropping invalid values."""
    return F.array_compact(
        F.array_distinct(F.transform(id_strings, lambda text: whole_number(text)))
    )


def json_flag(value: Column) -> Column:
    """Cast a JSON boolean variant to a boolean. Any other value, such as `"true"`, yields null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_field(column: str, field_name: str) -> Column:
    """Return one field of a JSON object as a string, or null."""
    return read_json(column, "map<string,string>")[field_name]


def json_string(text: Column) -> Column:
    """Serialize text as a quoted, escaped JSON string."""
    return F.when(
        text.isNotNull(),
        F.regexp_extract(F.to_json(F.array(text)), r"(?s)\A\[(.*)\]\z", 1),
    )
