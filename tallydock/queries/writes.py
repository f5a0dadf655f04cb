"""Table write modes: append, overwrite and date-partitioned writes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallydock.functions.dates import day_start
from tallydock.operators.extracts import extract_day
from tallydock.operators.facts import FACT_COLUMNS, is_late_arrival, daily_fact
from tallydock.queries.schedule import RUN_DATE, split_by_arrival
from tallydock.queries.shared_sql import (
    DATED_TRIPS,
    FACT,
    FACT_MEASURES,
    IS_LATE,
    RECORD_FIELDS,
)
from tallydock.sources.bikeshare import TRIP_RECORD, read_source
from tallydock.sources.day_tables import (
    create_partitioned,
    day_table,
    insert_partitioned,
)
from tallydock.sources.schemas import conform_to_schema
from tallydock.sources.tables import Table, create_scratch_namespace

DEPARTURES = "start_date timestamp, start_station_name string"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three trip extracts to a new staging table and return the table.

    The extracts cover trips before the run date, on it, and on or after it. Appends do not
    deduplicate, so the run date's trips appear twice.
    """
    trips_df = conform_to_schema(read_source(spark, data_dir, "trips"), TRIP_RECORD)
    staging_table = Table(spark, f"{create_scratch_namespace(spark, 'staging')}.trips")
    run_date_start = day_start(trips_df, "start_date", RUN_DATE)
    staging_table.append(trips_df.filter(trips_df["start_date"] < run_date_start))
    staging_table.append(extract_day(trips_df, "start_date", RUN_DATE))
    staging_table.append(trips_df.filter(trips_df["start_date"] >= run_date_start))
    return staging_table.read()


TABLE_APPEND_SQL = f"""
SELECT {RECORD_FIELDS} FROM {DATED_TRIPS} WHERE trip_date IS NOT NULL
UNION ALL
SELECT {RECORD_FIELDS} FROM {DATED_TRIPS} WHERE trip_date = DATE '2018-01-02'
"""


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table for all dates, then overwrite it with only the run date's rows.

    Returns the table, which retains no rows from the first write.
    """
    trips_df = read_source(spark, data_dir, "trips")
    fact_table = Table(
        spark, f"{create_scratch_namespace(spark, 'dwh')}.facts_trips_daily"
    )
    fact_table.replace(daily_fact(trips_df))
    fact_table.replace(daily_fact(trips_df, run_date=RUN_DATE))
    return fact_table.read()


TABLE_REPLACE_SQL = f"SELECT * FROM {FACT} WHERE trip_date = DATE '2018-01-02'"


def partitioned_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the date-partitioned departures table, then replace it by rerunning the CTAS.

    The table has one row per trip with its start time and station name. Trips with a null start
    time go to the null partition.
    """
    trips_df = read_source(spark, data_dir, "trips")
    departures_table = day_table(
        spark, f"{create_scratch_namespace(spark, 'staging')}.departures"
    )
    create_partitioned(trips_df, departures_table, DEPARTURES, "start_date")
    create_partitioned(trips_df, departures_table, DEPARTURES, "start_date")
    return departures_table.read()


PARTITIONED_CTAS_SQL = f"""
SELECT start_date, start_station_name, trip_date AS partition_date FROM {DATED_TRIPS}
"""


def partitioned_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the departures table from the first batch of trips, then insert all trips.

    The insert appends to existing partitions and creates new ones, so the first batch appears
    twice in the returned table.
    """
    trips_df = read_source(spark, data_dir, "trips")
    departures_table = day_table(
        spark, f"{create_scratch_namespace(spark, 'staging')}.departures"
    )
    create_partitioned(
        split_by_arrival(trips_df)[0], departures_table, DEPARTURES, "start_date"
    )
    insert_partitioned(trips_df, departures_table, "start_date")
    return departures_table.read()


PARTITIONED_INSERT_SQL = f"""
{PARTITIONED_CTAS_SQL} UNION ALL {PARTITIONED_CTAS_SQL} WHERE loaded_at < '2018-01-02 05:00:00'
"""


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned fact table, then overwrite exactly two partitions.

    The table is first written from on-time trips. The run date is then restated to include
    late-arriving trips, and the next day's partition is cleared by overwriting it with no rows.
    """
    trips_df = read_source(spark, data_dir, "trips")
    fact_table = Table(
        spark,
        f"{create_scratch_namespace(spark, 'dwh')}.facts_trips_daily",
        ("trip_date",),
    )
    restated_df = daily_fact(trips_df, run_date=RUN_DATE)
    fact_table.replace(daily_fact(trips_df.filter(~is_late_arrival())))
    fact_table.replace_partitions(restated_df, [RUN_DATE])
    # restated_df has no rows for the next day, so this clears that partition.
    fact_table.replace_partitions(restated_df, [RUN_DATE + timedelta(days=1)])
    return fact_table.read().select(*FACT_COLUMNS)


PARTITIONED_WRITE_SQL = f"""
SELECT trip_date, start_station_id, {FACT_MEASURES} FROM {DATED_TRIPS}
WHERE trip_date = '2018-01-02' OR (trip_date <> '2018-01-03' AND NOT {IS_LATE}) GROUP BY ALL
"""
