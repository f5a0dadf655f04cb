"""Compute an anomaly score for each station-day before it is published.

Volume and durations are compared with the same station on the same day type (weekday or weekend).
The rates of incomplete, duplicate and late rows are compared with network-wide rates. Each deviation
is scaled to an approximate z-score, so that small and large stations can be ranked together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null
from tallydock.functions.dates import is_weekend, falls_on_dates, utc_date
from tallydock.operators.facts import FACT_KEYS, is_late_arrival
from tallydock.operators.ordered import KeyOrder, running_sum
from tallydock.sources.folders import materialize

# Maps each rate signal to its row-count column.
_RATE_COLUMNS = {
    "nulls": "incomplete_rows",
    "repeats": "repeated_rows",
    "lateness": "late_rows",
}

# Lower bound on the standard deviation of log durations, to avoid false positives on uniform data.
_MIN_LOG_SPREAD = 0.1


def station_day_measures(trips: DataFrame) -> DataFrame:
    """Aggregate row counts and log-duration moments for each station-day with trips."""
    log_duration = F.log(F.when(F.col("duration_sec") > 0, F.col("duration_sec")))
    is_complete = all_not_null(["trip_id", "start_station_name", log_duration])
    per_trip = (
        trips.filter(F.col("start_date").isNotNull())
        .groupBy(
            utc_date(F.col("start_date")).alias("trip_date"),
            "start_station_id",
            "trip_id",
        )
        .agg(
            F.count("*").alias("trip_rows"),
            F.count_if(~is_complete).alias("incomplete_rows"),
            F.greatest(F.count("trip_id") - 1, F.lit(0)).alias("repeated_rows"),
            F.count_if(is_late_arrival()).alias("late_rows"),
            F.count(log_duration).alias("timed_rows"),
            F.sum(log_duration).alias("log_sum"),
            F.sum(log_duration * log_duration).alias("log_squares"),
        )
        .drop("trip_id")
    )
    return _sum_by_station_day(per_trip)


def anomaly_scores(measures: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute each station-day's z-score per signal and their L2 norm, ``anomaly_score``.

    ``main_signal`` names the largest deviation, and ``day_rank`` is 1 for a day's most anomalous
    station. Rates below the network rate score zero. Every run date since a station's first trip
    is scored, because a missing day is the most suspicious case.
    """
    measures = materialize(measures, "station-days")
    trip_rows = F.col("trip_rows")
    timed_rows = F.col("timed_rows")
    log_sum = F.col("log_sum")
    mean_log = F.try_divide(log_sum, timed_rows)
    within_day_variance = F.try_divide(
        F.sum(F.col("log_squares") - log_sum * mean_log),
        F.sum(F.greatest(timed_rows - 1, F.lit(0))),
    )
    network_stats = measures.agg(
        F.sqrt(F.greatest(within_day_variance, F.lit(_MIN_LOG_SPREAD**2))).alias(
            "log_spread"
        ),
        *(
            F.try_divide(F.sum(count), F.sum(trip_rows)).alias(name)
            for name, count in _RATE_COLUMNS.items()
        ),
    ).first()

    baseline_window = Window.partitionBy(
        "start_station_id", is_weekend(F.col("trip_date"))
    )
    drift = mean_log - F.median(mean_log).over(baseline_window)
    deviations = {
        "volume": _anscombe_residual(trip_rows, F.col("expected_rows")),
        "duration": F.zeroifnull(drift * F.sqrt(timed_rows) / network_stats.log_spread),
        **{
            name: F.greatest(
                _anscombe_residual(F.col(count), trip_rows * network_stats[name]),
                F.lit(0.0),
            )
            for name, count in _RATE_COLUMNS.items()
        },
    }
    z_scores = {name: F.col(f"{name}_z") for name in deviations}
    main_signal = F.greatest(
        *(
            F.struct(F.abs(z_scores[name]).alias("size"), F.lit(name).alias("name"))
            for name in z_scores
        )
    )
    scored = materialize(
        _fill_missing_days(measures, run_dates)
        .withColumn("expected_rows", F.median(trip_rows).over(baseline_window))
        .withColumns({f"{name}_z": deviation for name, deviation in deviations.items()})
        .select(*FACT_KEYS, "trip_rows", "expected_rows", *z_scores.values())
        .withColumn(
            "anomaly_score", F.sqrt(sum(value * value for value in z_scores.values()))
        )
        .withColumn("main_signal", main_signal["name"]),
        "anomalies",
    )
    order = KeyOrder.fit(
        scored, ["trip_date"], [-F.col("anomaly_score"), "start_station_id"]
    )
    return order.scan(scored, day_rank=running_sum(F.lit(1)))


def _fill_missing_days(measures: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    is_run_date = falls_on_dates(measures, "trip_date", run_dates)
    first_date, last_date = (
        F.lit(fn(run_dates, default=None)).cast("date") for fn in (min, max)
    )
    expected_days = (
        measures.filter(F.col("trip_date") <= last_date)
        .groupBy("start_station_id")
        .agg(
            F.sequence(F.greatest(F.min("trip_date"), first_date), last_date).alias(
                "open_days"
            )
        )
        .select(F.explode("open_days").alias("trip_date"), "start_station_id")
        .filter(is_run_date)
    )
    # A station has at most two rows per day here. Downstream windows reuse this shuffle.
    all_days = measures.unionByName(expected_days, allowMissingColumns=True)
    return _sum_by_station_day(all_days.repartition("start_station_id"))


def _sum_by_station_day(df: DataFrame) -> DataFrame:
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in df.columns
        if name not in FACT_KEYS
    )
    return df.groupBy(*FACT_KEYS).agg(*totals)


def _anscombe_residual(observed: Column, expected: Column) -> Column:
    """Return the Anscombe residual, which has about unit variance for Poisson counts of any size."""
    return 2 * (F.sqrt(observed + 3 / 8) - F.sqrt(expected + 3 / 8))
