"""Strict parsers for numbers, timestamps and dates. Invalid input returns null.

Spark's casts alone are too lenient for feed validation: they trim padding and accept partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from adweir.functions.times import from_epoch_micros

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_SCIENTIFIC_NOTATION_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?[eE]([+-]?[0-9]+)\z"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_numeric(text: Column) -> Column:
    """Parse a number with at most 29 integer digits, rounding half up to nine decimal places."""
    exponent = F.regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, 1).try_cast(
        "double"
    )
    # A direct cast would build a billion-digit divisor for 1e-999999999 and overflow on 0e99.
    is_zero = (exponent < -F.length(text) - 10) | text.rlike(r"\A[+-]?[0.]+[eE]")
    numeric_text = F.when(text.rlike(_DECIMAL_PATTERN), text).when(
        exponent.isNotNull(), F.when(is_zero, "0").otherwise(text)
    )
    return numeric_text.try_cast("decimal(38,9)")


def as_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format `yyyy-MM-dd HH:mm:ss`."""
    matches_format = text.rlike(
        rf"\A{_ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
    )
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def parse_report_date(text: Column) -> Column:
    """Parse a valid date in the exact format `yyyy-MM-dd`, `MM/dd/yyyy` or `yyyyMMdd`."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    iso = F.regexp_replace(iso, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.regexp_extract(iso, rf"\A{_ISO_DATE_PATTERN}\z", 0).try_cast("date")


def parse_as_type(text: Column, type_name: str) -> Column:
    """Parse `text` as the given field list type."""
    parsers = {"INTEGER": as_integer, "NUMERIC": as_numeric, "TIMESTAMP": as_timestamp}
    return text if type_name == "STRING" else parsers[type_name](text)


def is_lossless_cast(data_type: DataType, type_name: str) -> bool:
    """Return whether every value of a Spark type can be cast losslessly to a field list type."""
    if type_name == "NUMERIC" and isinstance(data_type, DecimalType):
        return data_type.scale <= 9 and data_type.precision - data_type.scale <= 29
    if type_name == "TIMESTAMP":
        return isinstance(data_type, TimestampNTZType | DateType)
    return type_name == "STRING" or isinstance(data_type, IntegralType)


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a value for `parse_as_type`, with whole numbers as integers and timestamps in UTC."""
    if isinstance(data_type, TimestampType):
        return from_epoch_micros(F.unix_micros(value)).cast("string")
    if isinstance(data_type, FractionalType):
        int_value = value.try_cast("bigint")
        return F.when(int_value == value, int_value.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so Unicode look-alikes such as the Kelvin sign stay distinct."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
