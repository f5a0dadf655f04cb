"""Jobs that train models on historical data and apply them to the remaining data."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.dates import day_start
from tallydock.models import anomalies, usage
from tallydock.models.demand import forecast_departures
from tallydock.models.durations import DurationModel
from tallydock.models.matching import MatchModel, compare_accounts
from tallydock.operators.facts import FACT_KEYS, daily_totals
from tallydock.queries.schedule import BUSINESS_DAYS
from tallydock.sources.bikeshare import read_source
from tallydock.sources.folders import materialize

# Training cutoff (exclusive) for the trip models.
FIRST_UNSEEN_DAY = date(2018, 1, 15)

# Training cutoff (exclusive) on queued_at for the match model.
FIRST_UNSEEN_PAIR = datetime(2018, 1, 8, tzinfo=UTC)


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's departures for the last week from the preceding five weeks.

    Returns ``actual_trips`` alongside ``forecast_trips`` for evaluation.
    """
    totals = daily_totals(read_source(spark, data_dir, "trips")).select(
        *FACT_KEYS, "total_trips"
    )
    fact = materialize(totals, "fact")
    training_days = [day for day in BUSINESS_DAYS if day < FIRST_UNSEEN_DAY]
    forecast_days = [day for day in BUSINESS_DAYS if day >= FIRST_UNSEEN_DAY]
    return (
        forecast_departures(fact, training_days, forecast_days)
        .join(
            fact.filter(F.col("trip_date") >= FIRST_UNSEEN_DAY), list(FACT_KEYS), "left"
        )
        .withColumn("actual_trips", F.zeroifnull("total_trips"))
        .select("start_station_id", "trip_date", "actual_trips", "forecast_trips")
    )


def trip_duration_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null or non-positive trip durations, and predict all durations in the last week.

    That week is held out from training, so its actual durations can validate ``predicted_sec``.
    """
    trips = read_source(spark, data_dir, "trips").filter(
        F.col("start_date").isNotNull()
    )
    is_before_cutoff = F.col("start_date") < day_start(
        trips, "start_date", FIRST_UNSEEN_DAY
    )
    is_training = is_before_cutoff & (F.zeroifnull("duration_sec") > 0)
    predictions = DurationModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return predictions.select(
        "trip_id", "start_date", "start_station_id", "duration_sec", "predicted_sec"
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations with at least 50 trips into four usage types by hourly profile.

    ``distance`` is measured from a station's hourly trip shares to its cluster centroid.
    """
    profiles = usage.hourly_profiles(read_source(spark, data_dir, "trips"), min_rows=50)
    return usage.assign_usage_types(profiles, types=4)


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly queued account pairs with a model trained on earlier manual review labels.

    ``match_score`` is the estimated probability that both accounts belong to the same person.
    """
    id_columns = ("left_member_id", "right_member_id")
    reviews = read_source(spark, data_dir, "member_reviews")
    members = read_source(spark, data_dir, "dw_members")
    features = materialize(compare_accounts(reviews, members, *id_columns), "evidence")
    is_holdout = F.col("queued_at") >= FIRST_UNSEEN_PAIR
    model = MatchModel.fit(features.filter(~is_holdout), "same_person")
    scored = model.score(features.filter(is_holdout))
    return scored.select("review_id", *id_columns, "match_score", "is_match")


def load_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations within each day by the anomaly score of their trips.

    Each row has deviations for volume, duration, nulls, duplicates and late arrivals, the combined
    ``anomaly_score``, and the ``main_signal`` to investigate first.
    """
    trips = read_source(spark, data_dir, "trips")
    return anomalies.anomaly_scores(
        anomalies.station_day_measures(trips), BUSINESS_DAYS
    )
