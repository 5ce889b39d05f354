"""Safe casts from raw strings to typed values. Invalid input yields null instead of raising an error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use `\z` because `$` would also accept a trailing newline.
_UNSIGNED_INTEGER = r"\A[0-9]{1,18}\z"
_SIGNED_INTEGER = r"\A-?[0-9]{1,18}\z"
_DECIMAL = r"\A[0-9]{1,18}(?:\.[0-9]+)?\z"
_DECIMAL_TO_18_PLACES = r"\A([0-9]{1,18}(?:\.[0-9]{1,18}|\z))[0-9]*\z"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE = rf"\A{_DAY}\z"
_INSTANT = rf"\A{_DAY}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,6}})?Z\z"

# Raw string values that parse as true.
TRUE_STRINGS = ("true", "t", "1")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def whole_number(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(_UNSIGNED_INTEGER), text).cast("bigint")


def parse_signed_integer(text: Column | str) -> Column:
    """Parse an integer with an optional minus sign as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(_SIGNED_INTEGER), text).cast("bigint")


def decimal_number(text: Column | str, unit_letters: str = "") -> Column:
    """Parse an unsigned number with an optional fractional part as a double.

    Commas and any trailing characters in `unit_letters` are stripped: with "km", `900km` parses as 900.
    """
    if unit_letters:
        text = F.rtrim(text, F.lit(unit_letters))
    digits = F.replace(text, F.lit(","))
    return F.when(digits.rlike(_DECIMAL), digits).cast("double")


def parse_exact_decimal(text: Column | str) -> Column:
    """Parse like `decimal_number`, but return a fixed-point decimal for exact rounding and monetary values.

    Digits beyond 18 decimal places are truncated, which does not affect later rounding.
    """
    digits = F.regexp_extract(F.replace(text, F.lit(",")), _DECIMAL_TO_18_PLACES, 1)
    return F.nullif(digits, F.lit("")).cast("decimal(36,18)")


def iso_date(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` string as a date. Invalid dates yield null."""
    text = as_column(text)
    return F.when(text.rlike(_DATE), text).try_cast("date")


def instant(text: Column | str) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.ffffff]Z` as a timestamp. Invalid timestamps yield null."""
    text = as_column(text)
    return F.when(text.rlike(_INSTANT), text).try_cast("timestamp")


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def parse_boolean(text: Column | str) -> Column:
    """Return true for values in `TRUE_STRINGS` and false for anything else, including null."""
    return is_true(as_column(text).isin(*TRUE_STRINGS))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal without any time zone adjustment."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
