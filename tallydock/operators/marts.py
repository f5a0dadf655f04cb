"""Reports over the star schema. Trips are aggregated by station and day before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.operators.dimensions import station_regions
from tallydock.operators.facts import FACT_KEYS, rollup_aggregates, with_mean_duration

# Indexed by the grouping id of a cube over day and region.
_GRAINS = ["day_region", "day", "region", "all"]


def compute_daily_trip_totals(fact: DataFrame) -> DataFrame:
    """Sum trip counts over all stations, returning ``trip_date, number_of_trips_daily``."""
    return fact.groupBy("trip_date").agg(
        F.sum("total_trips").alias("number_of_trips_daily")
    )


def build_region_rollup(totals: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Roll up daily station totals by day and region, by day, by region, and overall.

    Stations without a region are grouped under null, so every grain sums to the same count.
    """
    cube = (
        totals.join(station_regions(station_dim), "start_station_id", "left")
        .cube("trip_date", "region_name")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            *rollup_aggregates(),
        )
    )
    return with_mean_duration(cube).select(
        "grain",
        "trip_date",
        "region_name",
        "total_trips",
        "sum_duration_sec",
        "avg_duration_sec",
    )


def get_top_stations(fact: DataFrame, station_dim: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` stations by trips per day and region; ties go to the lower station id.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n``
    rows per day, even for a large region.
    """
    rank_window = Window.partitionBy("trip_date", "region_name").orderBy(
        F.desc("total_trips"), "start_station_id"
    )
    return (
        fact.filter(F.col("total_trips") > 0)
        .join(station_regions(station_dim), "start_station_id")
        .withColumn("station_rank", F.row_number().over(rank_window))
        .filter(F.col("station_rank") <= top_n)
        .select(
            "trip_date",
            "region_name",
            "station_rank",
            "start_station_id",
            "total_trips",
        )
    )


def compute_utilization(fact: DataFrame, exports: DataFrame) -> DataFrame:
    """Compute daily departures per dock for each station, using its latest export as of the day."""
    capacities = (
        exports.groupBy("station_id", "export_date")
        .agg(F.max("capacity").alias("capacity"))
        .select(
            F.col("export_date").alias("trip_date"),
            F.col("station_id").alias("start_station_id"),
            F.struct("export_date", "capacity").alias("export"),
        )
    )
    # Each station has at most two rows per day here; the export row sorts before the fact row.
    as_of_window = (
        Window.partitionBy("start_station_id")
        .orderBy("trip_date", F.col("export").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    capacity = F.col("capacity")
    return (
        fact.select(*FACT_KEYS, "total_trips")
        .unionByName(capacities, allowMissingColumns=True)
        .filter(F.col("start_station_id").isNotNull())
        .withColumn("latest", F.last("export", ignorenulls=True).over(as_of_window))
        .filter(F.col("export").isNull())
        .select(*FACT_KEYS, "total_trips", "latest.*")
        .withColumn(
            "trips_per_dock", F.when(capacity > 0, F.col("total_trips") / capacity)
        )
    )
