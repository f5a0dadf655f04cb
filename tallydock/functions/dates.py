"""Date and time helpers. Timestamps map to UTC dates regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from tallydock.functions.columns import to_column

# A run date is processed at this UTC hour on the following day.
RUN_HOUR = 5

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def contiguous_date_ranges(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Return the first and last date of each contiguous range in ``dates``, in order."""
    by_ordinal = {day.toordinal(): day for day in sorted(dates)}
    starts = [
        day for ordinal, day in by_ordinal.items() if ordinal - 1 not in by_ordinal
    ]
    ends = [day for ordinal, day in by_ordinal.items() if ordinal + 1 not in by_ordinal]
    return list(zip(starts, ends))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR), F.lit(24)
    ).cast("int")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def is_weekend(day: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(day) >= 5


def scheduled_run_timestamp(run_date: Column) -> Column:
    """Return the timestamp at which the daily jobs process ``run_date``."""
    return _utc_timestamp(F.date_add(run_date, 1), RUN_HOUR)


def column_to_date(df: DataFrame, col_name: str) -> Column:
    """Convert a ``timestamp``, ``timestamp_ntz`` or ``date`` column to a date."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return utc_date(to_column(col_name))
    return to_column(col_name).cast("date")


def add_interval(col: Column, data_type: DataType, interval: timedelta) -> Column:
    """Add ``interval`` to ``col`` of type ``data_type``, ignoring daylight saving transitions."""
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(
            F.unix_micros(col) + interval // timedelta(microseconds=1)
        )
    return col.cast("timestamp_ntz") + F.lit(interval)


def day_start(df: DataFrame, col_name: str, day: date) -> Column:
    """Return the start of ``day`` in the column's type, which allows predicate pushdown."""
    return _midnight_as_type(_date_literal(day), df.schema[col_name].dataType)


def falls_on_dates(df: DataFrame, col_name: str, dates: Iterable[date]) -> Column:
    """Return true where the column falls on one of ``dates``.

    Each contiguous date range becomes a range predicate on the untransformed column, so files,
    row groups and partitions outside those ranges can be pruned.
    """
    col = to_column(col_name)
    data_type = df.schema[col_name].dataType
    predicates = [
        (col >= _midnight_as_type(_date_literal(start), data_type))
        & (col < _midnight_as_type(F.date_add(_date_literal(end), 1), data_type))
        for start, end in contiguous_date_ranges(dates)
    ]
    return _any_of(predicates) if predicates else F.lit(False)


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _midnight_as_type(day: Column, data_type: DataType) -> Column:
    return (
        _utc_timestamp(day, 0)
        if isinstance(data_type, TimestampType)
        else day.cast(data_type)
    )


def _utc_timestamp(day: Column, hour: int) -> Column:
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * _SECONDS_PER_DAY + hour * _SECONDS_PER_HOUR
    )
