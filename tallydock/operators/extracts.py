"""Filter a table's rows by run date or arrival time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column, columns
from tallydock.functions.dates import falls_on_dates


def extract_days(
    df: DataFrame, time_column: str, run_dates: Iterable[date]
) -> DataFrame:
    """Return the rows whose ``time_column`` falls on one of the run dates, excluding nulls."""
    return df.filter(falls_on_dates(df, time_column, run_dates))


def extract_day(df: DataFrame, time_column: str, run_date: date) -> DataFrame:
    """Return the rows whose ``time_column`` falls on the run date, with all columns."""
    return extract_days(df, time_column, [run_date])


def extract_mart_slice(
    df: DataFrame, date_column: str, column_names: Sequence[str], run_date: date
) -> DataFrame:
    """Select the given columns for the run date, without aggregating or deduplicating."""
    return extract_day(df, date_column, run_date).select(*columns(column_names))


def split_at_cutoffs(
    df: DataFrame, column_name: str, cutoffs: Sequence[object]
) -> list[DataFrame]:
    """Split ``df`` into batches: the rows before each ascending cutoff, then the rest, including nulls."""
    value, batches = to_column(column_name), []
    for cutoff in cutoffs:
        batches.append(df.filter(value < F.lit(cutoff)))
        df = df.filter((value >= F.lit(cutoff)) | value.isNull())
    return [*batches, df]
