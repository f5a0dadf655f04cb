"""Run dates and input batch boundaries for the built-in jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tallydock.functions.dates import RUN_HOUR, date_range
from tallydock.operators.extracts import split_at_cutoffs

RUN_DATE = date(2018, 1, 2)
RUN_DATES = date_range(date(2018, 1, 1), date(2018, 1, 3))
BUSINESS_DAYS = date_range(date(2017, 12, 11), date(2018, 1, 21))
LANDED_DAYS = date_range(date(2018, 1, 1), date(2018, 1, 7))

# Scheduled start times for the first two run dates.
RUN_STARTS = [datetime(2018, 1, day, RUN_HOUR, tzinfo=UTC) for day in (2, 3)]


def split_by_arrival(
    df: DataFrame, arrival_column: str = "loaded_at"
) -> list[DataFrame]:
    """Split rows into three batches by arrival time, using :data:`RUN_STARTS` as cutoffs."""
    return split_at_cutoffs(df, arrival_column, RUN_STARTS)


def split_by_load_batch(df: DataFrame) -> list[DataFrame]:
    """Split a warehouse table into three batches by ``batch_id`` at :data:`RUN_STARTS` dates."""
    return split_at_cutoffs(
        df, "batch_id", [f"b{start:%Y%m%d}" for start in RUN_STARTS]
    )
