"""Jobs that build the star schema and its downstream reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import balances, dimensions, extracts, facts, marts
from tallydock.operators.duplicates import keep_greatest
from tallydock.queries.schedule import RUN_DATE
from tallydock.queries.shared_sql import (
    DATED_TRIPS,
    DIMENSION,
    FACT,
    FACT_MEASURES,
    IS_LATE,
    STATION_REGIONS,
)
from tallydock.sources.bikeshare import read_source
from tallydock.sources.tables import Table, create_scratch_namespace


def extract_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract trips that start on the run date (UTC), keeping all columns."""
    return extracts.extract_day(
        read_source(spark, data_dir, "trips"), "start_date", run_date
    )


EXTRACT_DAY_SQL = f"""
SELECT * EXCLUDE (trip_date) FROM {DATED_TRIPS} WHERE trip_date = DATE '2018-01-02'
"""


def mart_slice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the trip counts reported by fleets for the run date, one row per report."""
    daily_counts = read_source(spark, data_dir, "bike_trips_daily")
    output_columns = ["trip_date", "number_of_trips_daily"]
    return extracts.extract_mart_slice(
        daily_counts, "trip_date", output_columns, run_date
    )


MART_SLICE_SQL = """
SELECT trip_date, number_of_trips_daily FROM bike_trips_daily WHERE trip_date = DATE '2018-01-02'
"""


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension by joining stations to their region names.

    Region ids are compared as strings. Unmatched stations are dropped and duplicate ids cause
    join fan-out; ``dimension_loss_audit`` reports the impact.
    """
    return dimensions.station_dimension(
        read_source(spark, data_dir, "stations"),
        read_source(spark, data_dir, "regions"),
    )


DIMENSION_JOIN_SQL = f"SELECT * FROM {DIMENSION}"


def lossless_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station dimension that joins to the fact without dropping or duplicating trips.

    Fixes the issues reported by ``dimension_loss_audit``: stations are deduplicated, those without
    a region are retained, and those found only in trips become inferred members. Trips without a
    station match the null-id row through a null-safe join.
    """
    tables = (
        read_source(spark, data_dir, name) for name in ("trips", "stations", "regions")
    )
    return dimensions.build_complete_dimension(*tables)


LOSSLESS_DIMENSION_SQL = f"""
SELECT station_id, name AS station_name, region_name, capacity, false AS is_inferred
FROM stations LEFT JOIN {STATION_REGIONS} ON start_station_id = station_id
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY capacity DESC, name DESC) = 1
UNION ALL
SELECT start_station_id, start_station_name, NULL, NULL, true
FROM trips ANTI JOIN stations ON start_station_id = station_id
WHERE start_station_id IS NOT NULL GROUP BY start_station_id, start_station_name
QUALIFY row_number() OVER (PARTITION BY start_station_id
                           ORDER BY count(start_station_name) DESC, start_station_name) = 1
UNION ALL
SELECT NULL, 'Unknown station', NULL, NULL, true
"""


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, total duration and mean duration by day and start station.

    The count excludes null trip ids, while the sum and mean exclude null durations, so the mean
    may differ from the sum divided by the count.
    """
    return facts.daily_fact(read_source(spark, data_dir, "trips"))


DAILY_FACT_SQL = f"SELECT * FROM {FACT}"


def late_trip_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days that need reprocessing because trips arrived after their 05:00 run.

    ``published_trips`` is the count at run time; ``restated_trips`` includes late-arriving trips.
    """
    return facts.find_restatements(read_source(spark, data_dir, "trips"))


LATE_TRIP_RESTATEMENT_SQL = f"""
SELECT trip_date, start_station_id, count(*) FILTER ({IS_LATE}) AS late_rows,
       count(trip_id) FILTER (NOT {IS_LATE}) AS published_trips, count(trip_id) AS restated_trips,
       CAST(coalesce(sum(duration_sec) FILTER ({IS_LATE}), 0) AS BIGINT) AS late_duration_sec,
       max(loaded_at) AS last_loaded_at
FROM {DATED_TRIPS} GROUP BY ALL HAVING late_rows > 0
"""


def region_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip counts and durations by day and region, with subtotals.

    ``grain`` identifies each row's aggregation level. Each station maps to exactly one region,
    possibly null, so all grains have the same total.
    """
    totals = facts.daily_totals(read_source(spark, data_dir, "trips"))
    mart = Table(spark, f"{create_scratch_namespace(spark, 'mart')}.region_daily")
    mart.replace(marts.build_region_rollup(totals, dimension_join(spark, data_dir)))
    return mart.read()


REGION_DAILY_MART_SQL = f"""
SELECT ['day_region', 'day', 'region', 'all'][grouping(trip_date, region_name) + 1] AS grain,
       trip_date, region_name, {FACT_MEASURES}
FROM {DATED_TRIPS} LEFT JOIN {STATION_REGIONS} USING (start_station_id)
WHERE trip_date IS NOT NULL GROUP BY CUBE (trip_date, region_name) HAVING count(*) > 0
"""


def top_stations_by_region(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top start stations by trip count for each region and day.

    Ranks are unique: ties are broken by ascending station id.
    """
    return marts.get_top_stations(
        daily_fact(spark, data_dir), dimension_join(spark, data_dir), places
    )


TOP_STATIONS_BY_REGION_SQL = f"""
SELECT trip_date, region_name,
       CAST(row_number() OVER (PARTITION BY trip_date, region_name
                               ORDER BY total_trips DESC, start_station_id) AS INT) AS station_rank,
       start_station_id, total_trips
FROM {FACT} JOIN {STATION_REGIONS} USING (start_station_id)
WHERE total_trips > 0 AND region_name IS NOT NULL QUALIFY station_rank <= 5
"""


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips per dock for each station and day.

    Capacity changes over time, so it comes from an as-of join to the station's latest export on
    or before that day.
    """
    exports = read_source(spark, data_dir, "station_exports")
    return marts.compute_utilization(daily_fact(spark, data_dir), exports)


STATION_UTILIZATION_SQL = f"""
SELECT trip_date, start_station_id, total_trips, export_date, capacity,
       CASE WHEN capacity > 0 THEN total_trips / capacity END AS trips_per_dock
FROM {FACT} ASOF LEFT JOIN (
    SELECT station_id, export_date, max(capacity) AS capacity FROM station_exports GROUP BY ALL
) ON start_station_id = station_id AND trip_date >= export_date
WHERE start_station_id IS NOT NULL
"""


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needs per day without rebalancing.

    The latest version of each trip counts as a departure at its start and an arrival at its end.
    """
    order_by = [
        "loaded_at",
        "end_date",
        "start_date",
        "start_station_id",
        "end_station_id",
    ]
    trips = read_source(spark, data_dir, "trips").select("trip_id", *order_by)
    return balances.flow_balance(
        keep_greatest(trips.dropna(subset="trip_id"), ["trip_id"], order_by)
    )


STATION_FLOW_BALANCE_SQL = f"""
WITH kept AS (
    SELECT * FROM {DATED_TRIPS} WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id
                               ORDER BY loaded_at DESC, end_date DESC, start_date DESC,
                                        start_station_id DESC, end_station_id DESC) = 1
), events AS (
    SELECT CAST(moment AS DATE) AS flow_date, station_id, step,
           sum(step) OVER (PARTITION BY flow_date, station_id ORDER BY moment) AS balance
    FROM (
        SELECT start_station_id AS station_id, start_date AS moment, -1 AS step FROM kept
        UNION ALL SELECT end_station_id, end_date, 1 FROM kept
    )
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT flow_date, station_id, count(*) FILTER (step < 0) AS departures,
       count(*) FILTER (step > 0) AS arrivals,
       CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed
FROM events GROUP BY ALL
"""
