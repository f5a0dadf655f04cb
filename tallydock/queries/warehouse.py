"""The daily load and mart refresh jobs, run against an empty warehouse."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.facts import FACT_COLUMNS, FACT_KEYS, is_late_arrival
from tallydock.plans.daily_load import DailyLoad
from tallydock.plans.mart import read_mart, refresh_mart, get_stale_dates
from tallydock.plans.warehouse import Warehouse
from tallydock.queries.schedule import (
    BUSINESS_DAYS,
    RUN_DATE,
    RUN_DATES,
    split_by_arrival,
)
from tallydock.queries.shared_sql import (
    BUSINESS_CALENDAR,
    DATED_TRIPS,
    DIMENSION,
    FACT,
    IS_LATE,
)
from tallydock.skew import Lookup
from tallydock.sources.bikeshare import (
    REGIONS,
    STATIONS,
    TRIP_RECORD,
    TRIPS,
    read_source,
)
from tallydock.sources.csv_files import export_csv
from tallydock.sources.day_tables import PARTITION_DATE
from tallydock.sources.declared import Source
from tallydock.sources.folders import materialize, create_scratch_folder
from tallydock.sources.literals import create_literal_df
from tallydock.sources.schemas import as_schema, to_field_list_json
from tallydock.sources.signals import parse_logged_signals, get_dates_signalled_in_time
from tallydock.sources.tables import create_scratch_namespace
from tallydock.streaming.loads import publish_loads
from tallydock.streaming.sinks import run_available_now

log = logging.getLogger(__name__)

_DECLARED_TRIPS = (
    f"{TRIP_RECORD}, end_date timestamp, end_station_id string, bike_id string, "
    "rider_type string, rider_note string"
)


def warehouse_load(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Run the daily load into a new warehouse and return the fact table.

    Stations, regions and daily trips are staged as CSV and loaded into raw tables, which feed the
    fact and dimension tables. A date's completion signal is written last, only if both have rows.
    """
    daily_load = DailyLoad.from_folder(Warehouse.scratch(spark), data_dir)
    daily_load.run(run_dates)
    return daily_load.warehouse.fact.read().select(*FACT_COLUMNS)


WAREHOUSE_LOAD_SQL = (
    f"SELECT * FROM {FACT} WHERE trip_date BETWEEN '2018-01-01' AND '2018-01-03'"
)


def warehouse_backfill(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Backfill multiple run dates in one pass and return the load report.

    The report has one row per date with ``raw_rows``, ``fact_rows``, ``dim_rows`` and a
    ``complete`` flag. A date without trips is reported but gets no completion signal.
    """
    daily_load = DailyLoad.from_folder(
        Warehouse.scratch(spark), data_dir, through_csv=False
    )
    return daily_load.run(run_dates)


WAREHOUSE_BACKFILL_SQL = f"""
SELECT *, fact_rows > 0 AND dim_rows > 0 AS complete FROM (
    SELECT run_date, (SELECT count(*) FROM {DATED_TRIPS} WHERE trip_date = run_date) AS raw_rows,
           (SELECT count(*) FROM {FACT} WHERE trip_date = run_date) AS fact_rows,
           (SELECT count(*) FROM {DIMENSION}) AS dim_rows
    FROM {BUSINESS_CALENDAR}
)
"""


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a load that fails between the raw and fact writes.

    The second date is loaded without its late-arriving trips, then partially rerun. Resuming must
    reload it, load the third date and skip the first. The result shows ``raw_rows`` next to the
    fact measures for each station and date, exposing any lost or duplicated rows.
    """
    first_date, second_date, _ = RUN_DATES
    warehouse = Warehouse.scratch(spark)
    daily_load = DailyLoad.from_folder(warehouse, data_dir, through_csv=False)
    daily_load.run([first_date])
    replace(daily_load, trips=daily_load.trips.filter(~is_late_arrival())).run(
        [second_date]
    )
    daily_load.load_raw([second_date])
    if second_date in warehouse.completed_loads.dates():
        raise RuntimeError(
            f"{second_date} is signalled although it is only half loaded"
        )
    daily_load.resume(RUN_DATES)

    raw_df = warehouse.raw_trips.read().select(
        F.col(PARTITION_DATE).alias("trip_date"),
        "start_station_id",
        F.lit(1).alias("raw_rows"),
    )
    return (
        raw_df.unionByName(warehouse.fact.read(), allowMissingColumns=True)
        .groupBy(*FACT_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_rows", "total_trips", "sum_duration_sec")
            )
        )
    )


WAREHOUSE_RESTART_SQL = f"""
SELECT trip_date, start_station_id, count(*) AS raw_rows, count(trip_id) AS total_trips,
       CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec
FROM {DATED_TRIPS} WHERE trip_date BETWEEN '2018-01-01' AND '2018-01-03' GROUP BY ALL
"""


def warehouse_catch_up(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Sync a warehouse with its source, skipping dates that are already up to date.

    The warehouse is seeded with the trips that had arrived by the morning of the run date. Returns
    the load report for the missing or changed dates.
    """
    daily_load = DailyLoad.from_folder(
        Warehouse.scratch(spark), data_dir, through_csv=False
    )
    replace(daily_load, trips=split_by_arrival(daily_load.trips)[0]).run(
        [day for day in run_dates if day < RUN_DATE]
    )
    return daily_load.catch_up(run_dates)


WAREHOUSE_CATCH_UP_SQL = f"""
SELECT * FROM ({WAREHOUSE_BACKFILL_SQL})
WHERE NOT complete OR run_date >= '2018-01-02'
   OR run_date IN (SELECT trip_date FROM {DATED_TRIPS} WHERE loaded_at >= '2018-01-02 05:00:00')
"""


def mart_refresh(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Publish per-fleet trip counts for the run dates marked complete in the signal log.

    A signal must be written no later than seven days after its date's run starts. Counts are
    published as reported, without aggregation. Returns the stored mart.
    """
    warehouse = Warehouse.scratch(spark)
    signals_df = parse_logged_signals(read_source(spark, data_dir, "load_signals"))
    fleet_counts_df = read_source(spark, data_dir, "bike_trips_daily")
    refresh_mart(
        warehouse,
        run_dates,
        fleet_counts_df,
        get_dates_signalled_in_time(signals_df, run_dates),
    )
    return read_mart(warehouse)


MART_REFRESH_SQL = """
SELECT trip_date, number_of_trips_daily FROM bike_trips_daily
SEMI JOIN load_signals
    ON object_name = 'signals/warehouse_load/' || strftime(trip_date, '%Y%m%d') || '/_SUCCESS'
    AND written_at AT TIME ZONE 'UTC' <= trip_date + INTERVAL 29 HOUR + INTERVAL 7 DAY
WHERE trip_date BETWEEN '2018-01-01' AND '2018-01-03'
"""


def warehouse_to_mart(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Run the daily load, refresh the mart and return the published daily totals.

    The refresh publishes only dates that have a load completion signal, so a date that fails
    validation has no row in the mart.
    """
    warehouse = Warehouse.scratch(spark)
    DailyLoad.from_folder(warehouse, data_dir, through_csv=False).run(run_dates)
    refresh_mart(warehouse, run_dates)
    return read_mart(warehouse)


WAREHOUSE_TO_MART_SQL = f"""
SELECT trip_date, count(trip_id) AS number_of_trips_daily
FROM {DATED_TRIPS} JOIN {BUSINESS_CALENDAR} ON trip_date = run_date
WHERE EXISTS {DIMENSION} GROUP BY ALL
"""


def declared_source_load(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Load stations from a query, regions from CSV and trips from a catalog table.

    Each source has a declared schema. The trips schema omits ``loaded_at`` and reads ``bike_id``
    as a string. Returns the stored raw trips, each with its start station's ``dim_rows`` count.
    """
    regions_path = create_scratch_folder(spark, "regions")
    trips_table_name = f"{create_scratch_namespace(spark, 'source')}.trips"
    export_csv(read_source(spark, data_dir, "regions"), regions_path)
    spark.catalog.createTable(
        trips_table_name, f"{data_dir}/trips.parquet", "parquet", as_schema(TRIPS)
    )
    table_paths = {"stations": f"{data_dir}/stations.parquet"}
    sources = {
        "stations": Source(
            "query",
            "SELECT * FROM stations",
            to_field_list_json(STATIONS),
            copies=table_paths,
        ),
        "regions": Source("csv", regions_path, to_field_list_json(REGIONS)),
        "trips": Source("table", trips_table_name, to_field_list_json(_DECLARED_TRIPS)),
    }
    warehouse = Warehouse.scratch(spark)
    DailyLoad.from_sources(warehouse, sources).run(run_dates)
    dim_counts_df = (
        warehouse.dimension.read()
        .groupBy(F.col("station_id").alias("start_station_id"))
        .count()
    )
    enriched_df = Lookup.of(dim_counts_df, ["start_station_id"]).attach(
        warehouse.raw_trips.read()
    )
    return enriched_df.select(
        *as_schema(_DECLARED_TRIPS).names, F.zeroifnull("count").alias("dim_rows")
    )


DECLARED_SOURCE_LOAD_SQL = f"""
SELECT * EXCLUDE (trip_date, loaded_at) REPLACE (CAST(bike_id AS VARCHAR) AS bike_id),
       (SELECT count(*) FROM {DIMENSION} WHERE station_id = start_station_id) AS dim_rows
FROM {DATED_TRIPS} WHERE trip_date BETWEEN '2017-12-11' AND '2018-01-21'
"""


def stale_mart_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish only reloaded dates, using load completion signals to trigger the publisher.

    All dates are loaded without their late-arriving trips and published. Three are then fully
    reloaded, and the publisher runs twice more. Returns the mart with each date's initial total
    (``first_trips``) and publish count (``publications``), derived from the refresh signals.
    """
    warehouse = Warehouse.scratch(spark)
    checkpoint_dir = create_scratch_folder(spark, "publisher")
    daily_load = DailyLoad.from_folder(warehouse, data_dir, through_csv=False)
    refresh_signals = set()

    def publish() -> None:
        run_available_now(spark, publish_loads(warehouse), checkpoint_dir)
        refresh_signals.update(
            warehouse.completed_refreshes.recorded(
                F.unix_micros("signalled_at")
            ).items()
        )

    replace(daily_load, trips=daily_load.trips.filter(~is_late_arrival())).run(
        BUSINESS_DAYS
    )
    publish()
    initial_totals_df = materialize(
        read_mart(warehouse).toDF("trip_date", "first_trips"), "first-figures"
    )
    daily_load.run(RUN_DATES)
    log.info(
        "Stale until they are published again: %s", sorted(get_stale_dates(warehouse))
    )
    publish()
    publish()
    publish_counts = list(Counter(day for day, _ in refresh_signals).items())
    publish_counts_df = create_literal_df(
        spark, publish_counts, "trip_date date, publications int"
    )
    return (
        read_mart(warehouse)
        .join(initial_totals_df, "trip_date", "left")
        .join(publish_counts_df, "trip_date")
    )


STALE_MART_REPUBLISH_SQL = f"""
SELECT trip_date, if(reloaded, all_trips, first_trips) AS number_of_trips_daily, first_trips,
       CAST(reloaded AS INTEGER) + CAST(first_trips IS NOT NULL AS INTEGER) AS publications
FROM (
    SELECT trip_date, trip_date BETWEEN '2018-01-01' AND '2018-01-03' AS reloaded,
           count(trip_id) AS all_trips,
           if(bool_and({IS_LATE}), NULL, count(trip_id) FILTER (NOT {IS_LATE})) AS first_trips
    FROM {DATED_TRIPS} JOIN {BUSINESS_CALENDAR} ON trip_date = run_date GROUP BY trip_date
)
WHERE publications > 0 AND EXISTS {DIMENSION}
"""
