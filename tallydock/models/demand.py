"""Forecast each station's daily departures.

A forecast is the network's typical volume for the day type (weekday or weekend) times the station's
share of that volume. Shares are unaffected by duplicate or partial daily loads, and such days are
excluded from the typical volume as outliers.
"""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallydock.functions.dates import is_weekend
from tallydock.operators.extracts import extract_days

# Weights decay exponentially with age, so forecasts adapt to station openings and closures.
_HALF_LIFE_DAYS = 14

# Prior strength, in trips, for shrinking a station's day-type share towards its overall share.
_PRIOR_TRIPS = 2.0

# A day is an outlier if its volume deviates from the day-type median by more than this fraction.
_USUAL_DEVIATION = 0.5


def forecast_departures(
    fact: DataFrame, training_days: Sequence[date], forecast_days: Sequence[date]
) -> DataFrame:
    """Return ``forecast_trips`` for each forecast day and each station with trips on a training day."""
    age_days = F.datediff(F.lit(max(training_days)), "trip_date")
    weekend = F.col("weekend")
    weight = F.col("weight")
    trips = F.col("total_trips")
    history = (
        extract_days(fact, "trip_date", training_days)
        .filter(F.col("start_station_id").isNotNull() & (trips > 0))
        .withColumn("weekend", is_weekend(F.col("trip_date")))
        .withColumn("weight", F.pow(F.lit(0.5), age_days / _HALF_LIFE_DAYS))
    )
    network_totals = history.groupBy("trip_date", weekend, weight).agg(
        F.sum(trips).alias("trips")
    )
    days = sorted(network_totals.collect())
    station_totals = history.groupBy("start_station_id").agg(
        F.sum(F.when(weekend, weight * trips).otherwise(0)).alias("on_weekends"),
        F.sum(F.when(weekend, 0).otherwise(weight * trips)).alias("on_weekdays"),
    )
    overall_share = F.try_divide(
        F.col("on_weekends") + F.col("on_weekdays"), F.lit(_weighted_volume(days))
    )

    def forecast(station_volume: Column, same_type_days: Sequence[Row]) -> Column:
        lift = (station_volume + _PRIOR_TRIPS) / (
            overall_share * _weighted_volume(same_type_days) + _PRIOR_TRIPS
        )
        return overall_share * lift * _typical_daily_volume(same_type_days or days)

    weekend_forecast = forecast(
        F.col("on_weekends"), [day for day in days if day.weekend]
    )
    weekday_forecast = forecast(
        F.col("on_weekdays"), [day for day in days if not day.weekend]
    )
    forecast_trips = F.when(is_weekend(F.col("trip_date")), weekend_forecast).otherwise(
        weekday_forecast
    )
    return station_totals.withColumn(
        "trip_date", F.explode(F.lit(sorted(set(forecast_days))))
    ).select("start_station_id", "trip_date", forecast_trips.alias("forecast_trips"))


def _weighted_volume(days: Sequence[Row]) -> float:
    return sum(day.weight * day.trips for day in days)


def _typical_daily_volume(days: Sequence[Row]) -> float:
    if not days:
        return 0.0
    median = statistics.median_low(day.trips for day in days)
    inliers = [
        day for day in days if abs(day.trips - median) <= _USUAL_DEVIATION * median
    ]
    return _weighted_volume(inliers) / sum(day.weight for day in inliers)
