"""The daily jobs as streams. Each returns a writer for :func:`tallydock.streaming.sinks.start`.

No watermark is set, because trips must be counted however late they arrive. The state store
therefore retains one small entry per key indefinitely.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallydock.functions.columns import all_not_null
from tallydock.functions.dates import utc_date, truncate_to_utc_hour
from tallydock.operators.dimensions import station_regions
from tallydock.operators.extracts import extract_days
from tallydock.operators.facts import FACT_KEYS, daily_fact
from tallydock.parallel import together
from tallydock.plans.mart import MART_SCHEMA, get_pending_dates, refresh_mart
from tallydock.plans.merges import LOAD_BATCH, with_batch
from tallydock.plans.shard_loads import split_records_by_validity
from tallydock.plans.warehouse import Warehouse
from tallydock.skew import Lookup
from tallydock.sources.bikeshare import TRIP_RECORD
from tallydock.sources.day_tables import PARTITION_DATE, with_partition_date
from tallydock.sources.folders import Spool, Workspace
from tallydock.sources.literals import build_calendar, create_literal_df
from tallydock.sources.schemas import as_schema
from tallydock.sources.signals import SignalTable, parse_logged_signals
from tallydock.sources.tables import Table
from tallydock.streaming.sinks import upsert_into

SIGNALLED_TOTALS = (
    "trip_date date, signalled_at timestamp, number_of_trips_daily bigint"
)


def ingest_table(spark: SparkSession, name: str) -> Table:
    """Return the named table, partitioned by date and then by micro-batch ID."""
    return Table(spark, name, (PARTITION_DATE, LOAD_BATCH))


def ingest_trips(
    lines_df: DataFrame, raw_table: Table, quarantine_table: Table
) -> DataStreamWriter:
    """Load valid lines from landing shards into an :func:`ingest_table` and quarantine the rest.

    Each micro-batch overwrites only its own partitions, so retries never ingest a file twice.
    """

    def split_batch(
        batch_df: DataFrame, batch_id: int, spool: Spool | None
    ) -> tuple[DataFrame, DataFrame]:
        valid_df, invalid_df = split_records_by_validity(
            with_batch(batch_df, batch_id), TRIP_RECORD, spool
        )
        return with_partition_date(valid_df, "start_date"), invalid_df

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(raw_table.spark, "judged") as workspace:
            valid_df, invalid_df = split_batch(batch_df, batch_id, workspace.spool())
            together(
                raw_table.spark,
                # Each shard spans only a few dates, so no shuffle is needed.
                lambda: raw_table.unshuffled().replace_partitions(valid_df),
                lambda: quarantine_table.unshuffled().replace_partitions(invalid_df),
            )

    for table, df in zip(
        (raw_table, quarantine_table), split_batch(lines_df, 0, spool=None)
    ):
        table.prepare(df.schema)
    return lines_df.writeStream.foreachBatch(write_batch)


def maintain_daily_fact(trips: DataFrame, fact_table: Table) -> DataStreamWriter:
    """Upsert aggregates of all trips received into a fact table partitioned by ``trip_date``."""
    return upsert_into(daily_fact(trips), fact_table, FACT_KEYS)


def count_hourly_departures(
    trips: DataFrame, dimension_df: DataFrame, table: Table
) -> DataStreamWriter:
    """Deduplicate trips and upsert ``departures`` per hour and region into a date-partitioned table."""
    dedup_keys = ["trip_id", "start_date", "start_station_id"]
    departures_df = (
        trips.filter(all_not_null(["trip_id", "start_date"]))
        .select(*dedup_keys)
        .distinct()
    )
    counts_df = (
        Lookup.of(station_regions(dimension_df), ["start_station_id"])
        .attach(departures_df)
        .groupBy(
            truncate_to_utc_hour(F.col("start_date")).alias("hour_start"), "region_name"
        )
        .agg(F.count("*").alias("departures"))
    )
    keys = ["hour_start", "region_name"]
    return upsert_into(with_partition_date(counts_df, "hour_start"), table, keys)


def publish_loads(warehouse: Warehouse) -> DataStreamWriter:
    """Publish a date from the fact table to the mart each time the daily load signals it.

    The load must have run at least once. A signal only triggers the publisher, which finds pending
    dates by comparing both jobs' signals. A retried batch therefore publishes nothing twice, and a
    deleted signal publishes nothing.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_mart(warehouse, get_pending_dates(warehouse))

    warehouse.mart.prepare(as_schema(MART_SCHEMA))
    return warehouse.completed_loads.stream().writeStream.foreachBatch(publish_batch)


def publish_on_signal(
    log_df: DataFrame, trips: DataFrame, mart: Table, mart_signals: SignalTable
) -> DataStreamWriter:
    """Publish a date's trip count, as of its latest signal, whenever a signal is logged for it."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch has one row per signalled date, with the timestamp of its latest signal so far.
        signal_times = dict(batch_df.collect())
        published_dates = mart_signals.dates() & set(signal_times)
        if published_dates:
            published_df = mart.read_partitions(published_dates).select(
                "trip_date", F.unix_micros("signalled_at")
            )
            signal_times = dict(signal_times.items() - set(published_df.collect()))
        if signal_times:
            mart_signals.withdraw(signal_times)
            mart.unshuffled().replace_partitions(
                _count_trips_as_of_signal(trips, signal_times)
            )
            mart_signals.send(build_calendar(mart.spark, signal_times))

    mart.prepare(as_schema(SIGNALLED_TOTALS))
    signals_df = (
        parse_logged_signals(log_df)
        .groupBy("run_date")
        .agg(F.max(F.unix_micros("written_at")))
    )
    return signals_df.writeStream.outputMode("update").foreachBatch(publish_batch)


def _count_trips_as_of_signal(
    trips: DataFrame, signal_times: Mapping[date, int]
) -> DataFrame:
    """Count each date's trips loaded at or before its signal time, given in epoch microseconds."""
    times_df = create_literal_df(
        trips.sparkSession, list(signal_times.items()), "trip_date date, micros bigint"
    )
    cutoffs_df = times_df.select(
        "trip_date", F.timestamp_micros("micros").alias("signalled_at")
    )
    loaded_df = (
        extract_days(trips, "start_date", signal_times)
        .select(
            utc_date(F.col("start_date")).alias("trip_date"), "trip_id", "loaded_at"
        )
        .join(F.broadcast(cutoffs_df), "trip_date")
        .filter(F.col("loaded_at") <= F.col("signalled_at"))
    )
    return (
        loaded_df.unionByName(cutoffs_df, allowMissingColumns=True)
        .groupBy("trip_date", "signalled_at")
        .agg(F.count("trip_id").alias("number_of_trips_daily"))
    )
