"""Helpers for building expressions over caller-supplied column names."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Field = str | Column


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_column(field: Field) -> Column:
    """Convert an exact column name to a Column, or return a Column unchanged."""
    return F.col(quote(field)) if isinstance(field, str) else field


def columns(fields: Iterable[Field]) -> list[Column]:
    """Apply :func:`to_column` to each field."""
    return [to_column(field) for field in fields]


def all_not_null(fields: Iterable[Field]) -> Column:
    """Return true where all ``fields`` are non-null."""
    return reduce(
        operator.and_, (field.isNotNull() for field in columns(fields)), F.lit(True)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order; empty if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def row_hash(fields: Iterable[Field]) -> Column:
    """Return a 64-bit hash of ``fields`` that also depends on which of them are null."""
    cols = columns(fields)
    return F.xxhash64(*cols, *(col.isNull() for col in cols))


def sort_key(fields: Iterable[Field]) -> Column:
    """Build a composite sort key from ``fields``, ascending with nulls first."""
    return F.struct(
        *(field.alias(f"_{index}") for index, field in enumerate(columns(fields)))
    )
