"""The daily trip fact table, and additive measures that roll up across batches and grains."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column, columns
from tallydock.functions.dates import column_to_date, scheduled_run_timestamp, utc_date
from tallydock.operators.extracts import extract_day

FACT_KEYS = ("trip_date", "start_station_id")
FACT_COLUMNS = (*FACT_KEYS, "total_trips", "sum_duration_sec", "avg_duration_sec")
TOTAL_COLUMNS = ("total_trips", "sum_duration_sec", "timed_rows")


def daily_totals(
    trips: DataFrame,
    time_column: str = "start_date",
    keys: Sequence[str] = ("start_station_id",),
    id_column: str = "trip_id",
    measure: str = "duration_sec",
) -> DataFrame:
    """Aggregate ``total_trips``, ``sum_duration_sec`` and ``timed_rows`` by ``trip_date`` and keys.

    ``total_trips`` counts rows with an id, and ``timed_rows`` counts rows with a duration. Rows with
    a null ``time_column`` are excluded.
    """
    return (
        trips.filter(to_column(time_column).isNotNull())
        .groupBy(column_to_date(trips, time_column).alias("trip_date"), *columns(keys))
        .agg(
            F.count(to_column(id_column)).alias("total_trips"),
            F.sum(to_column(measure)).alias("sum_duration_sec"),
            F.count(to_column(measure)).alias("timed_rows"),
        )
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up rows of :func:`daily_totals`."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def with_mean_duration(totals: DataFrame) -> DataFrame:
    """Add ``avg_duration_sec``, the mean over the rows that have a duration."""
    return totals.withColumn(
        "avg_duration_sec", F.try_divide("sum_duration_sec", "timed_rows")
    )


def daily_fact(
    trips: DataFrame,
    time_column: str = "start_date",
    keys: Sequence[str] = ("start_station_id",),
    id_column: str = "trip_id",
    measure: str = "duration_sec",
    run_date: date | None = None,
) -> DataFrame:
    """Compute trip count, total and mean duration by day and keys, for one run date or all dates.

    ``trips`` may be a streaming DataFrame.
    """
    if run_date is not None:
        trips = extract_day(trips, time_column, run_date)
    totals = daily_totals(trips, time_column, keys, id_column, measure)
    return with_mean_duration(totals).drop("timed_rows")


def is_late_arrival() -> Column:
    """Check whether a trip reached the source too late for its start date's scheduled run."""
    return F.col("loaded_at") >= scheduled_run_timestamp(utc_date(F.col("start_date")))


def find_restatements(trips: DataFrame) -> DataFrame:
    """Find the fact rows affected by late-arriving trips, with published and restated counts."""
    is_late = F.col("late")
    has_id = F.col("trip_id").isNotNull()
    return (
        trips.filter(F.col("start_date").isNotNull())
        .withColumns(
            {"trip_date": utc_date(F.col("start_date")), "late": is_late_arrival()}
        )
        .groupBy(*FACT_KEYS)
        .agg(
            F.count_if(is_late).alias("late_rows"),
            F.count_if(has_id & ~is_late).alias("published_trips"),
            F.count_if(has_id).alias("restated_trips"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("duration_sec")))).alias(
                "late_duration_sec"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("late_rows") > 0)
    )
