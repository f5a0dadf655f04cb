"""Cluster stations into usage types by their hourly distribution of departures."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null
from tallydock.functions.dates import utc_hour
from tallydock.parallel import together
from tallydock.sources.folders import materialize

_HOURS_PER_DAY = 24

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def hourly_profiles(trips: DataFrame, min_rows: int) -> DataFrame:
    """Return ``profile``, the trip shares by UTC hour, for stations with at least ``min_rows`` rows."""
    hours = F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))
    hourly_counts = F.col("by_hour")
    total = F.col("trip_rows")
    shares = F.transform(hours, lambda hour: F.zeroifnull(hourly_counts[hour]) / total)
    return (
        trips.filter(all_not_null(["start_station_id", "start_date"]))
        .groupBy("start_station_id", utc_hour(F.col("start_date")).alias("hour"))
        .count()
        .groupBy("start_station_id")
        .agg(
            F.sum("count").alias("trip_rows"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("trip_rows") >= min_rows)
        .select("start_station_id", "trip_rows", shares.alias("profile"))
    )


def assign_usage_types(profiles: DataFrame, types: int) -> DataFrame:
    """Replace each ``profile`` with its cluster, ``usage_type``, and ``distance`` to the cluster mean."""
    profiles = materialize(profiles, "profiles")
    distances = F.array(
        *(
            _distance_to_centroid(F.lit(centroid))
            for centroid in _fit_centroids(profiles, types)
        )
    )
    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")) - 1
    ).cast("int")
    clustered = profiles.withColumn("distances", distances).withColumn(
        "usage_type", nearest_cluster
    )
    cluster_means = clustered.groupBy("usage_type").agg(
        F.array(
            *(F.avg(F.get("profile", hour)) for hour in range(_HOURS_PER_DAY))
        ).alias("mean")
    )
    return clustered.join(F.broadcast(cluster_means), "usage_type").select(
        "start_station_id",
        "trip_rows",
        "usage_type",
        _distance_to_centroid(F.col("mean")).alias("distance"),
    )


def _fit_centroids(profiles: DataFrame, types: int) -> list[list[float]]:
    distinct_profiles = sorted(
        row[0] for row in profiles.select("profile").distinct().take(types + 1)
    )
    if len(distinct_profiles) <= types:
        return distinct_profiles or [[0.0] * _HOURS_PER_DAY]
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    fit_tasks = (
        partial(KMeans(k=types, initSteps=types, seed=seed).fit, vectors)
        for seed in _SEEDS
    )
    best_model = min(
        together(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distance_to_centroid(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
