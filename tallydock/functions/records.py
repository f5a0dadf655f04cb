"""Strict parsing and validation of CSV records and their fields.

Spark's CSV reader and casts are permissive: they accept stray quotes, padded or signed numbers and
partial dates. These expressions enforce the exact format on external files instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tallydock.functions.text import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = (
    _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)


def split_record(line: Column) -> Column:
    """Split a record into raw fields, quotes included. Return null if the quoting is invalid."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"') | has_valid_quoting, split_valid_record(line))


def split_valid_record(line: Column) -> Column:
    """Like :func:`split_record`, for a record whose quoting is known to be valid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).otherwise(quoted_fields)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_record`. Return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``; null unless the format matches exactly. Timestamps are UTC."""
    if isinstance(data_type, IntegralType):
        text = _null_unless_matches(text, _INTEGER_PATTERN)
    elif isinstance(data_type, DateType):
        text = _null_unless_matches(text, _DATE_PATTERN)
    elif isinstance(data_type, TimestampNTZType | TimestampType):
        text = _null_unless_matches(text, _DATETIME_PATTERN)
    return cast_valid(text, data_type)


def cast_valid(text: Column, data_type: DataType) -> Column:
    """Like :func:`strict_cast`, for text whose format is known to be valid."""
    normalized = (
        F.concat(text, F.lit("Z")) if isinstance(data_type, TimestampType) else text
    )
    return normalized.try_cast(data_type)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
