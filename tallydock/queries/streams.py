"""Streaming jobs replayed from stored tables, restarting the query between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.extracts import split_at_cutoffs
from tallydock.operators.facts import FACT_COLUMNS
from tallydock.plans.merges import KEY_BLOCK, KeyPartitioner, batch_table, keyed_table
from tallydock.queries import star
from tallydock.queries.periods import MEMBER_PERIODS
from tallydock.queries.schedule import RUN_STARTS, split_by_arrival, split_by_load_batch
from tallydock.queries.shared_sql import (
    DATED_TRIPS,
    FACT,
    IS_GAP,
    IS_OVERLAP,
    VALIDATED_LINES,
    NEXT_STARTS,
    RECORD_FIELDS,
    STATION_REGIONS,
)
from tallydock.sources.bikeshare import TRIP_RECORD, read_source
from tallydock.sources.day_tables import PARTITION_DATE, day_table
from tallydock.sources.schemas import as_schema, conform_to_schema
from tallydock.sources.signals import SignalTable
from tallydock.sources.tables import Table, create_scratch_namespace
from tallydock.streaming import audits, loads
from tallydock.streaming.replay import Feed, ShardFeed, replay


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip shards into a date-partitioned raw table and return the table.

    Each record keeps its ``file_path``. Invalid lines are quarantined without blocking the rest of
    the file, and each file is loaded exactly once across restarts.
    """
    namespace = create_scratch_namespace(spark, "raw")
    raw_table = loads.ingest_table(spark, f"{namespace}.trips")
    quarantine_table = batch_table(spark, f"{namespace}.bad_lines")
    cutoff_paths = [f"trips/{run_start:%Y%m%d}" for run_start in RUN_STARTS]
    shard_feed = ShardFeed(
        split_at_cutoffs(
            read_source(spark, data_dir, "trip_lines"), "file_path", cutoff_paths
        )
    )
    replay(
        lambda lines_df: loads.ingest_trips(lines_df, raw_table, quarantine_table),
        shard_feed,
    )
    return raw_table.read().select(
        *as_schema(TRIP_RECORD).names, "file_path", PARTITION_DATE
    )


STREAM_TRIP_INGEST_SQL = f"""
SELECT {RECORD_FIELDS}, file_path, CAST(start_date AS DATE) AS partition_date
FROM {VALIDATED_LINES} WHERE verdict = 'loaded'
"""


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily fact table from a trip stream and return the table.

    Late-arriving trips update their trip date, so the result matches ``daily_fact`` with no rerun.
    """
    fact_table = Table(
        spark,
        f"{create_scratch_namespace(spark, 'dwh')}.facts_trips_daily",
        ("trip_date",),
    )
    trip_feed = _build_trip_feed(
        spark, data_dir, "start_date", "start_station_id", "duration_sec"
    )
    replay(lambda trips_df: loads.maintain_daily_fact(trips_df, fact_table), trip_feed)
    return fact_table.read().select(*FACT_COLUMNS)


STREAM_DAILY_FACT_SQL = f"SELECT * FROM {FACT}"


def stream_region_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by hour and region from a trip stream and return the counts.

    Trips are deduplicated on ID, start time and station, however late a duplicate arrives.
    """
    hourly_table = day_table(
        spark, f"{create_scratch_namespace(spark, 'mart')}.region_hourly"
    )
    dimension_df = star.dimension_join(spark, data_dir)
    trip_feed = _build_trip_feed(spark, data_dir, "start_date", "start_station_id")
    replay(
        lambda trips_df: loads.count_hourly_departures(
            trips_df, dimension_df, hourly_table
        ),
        trip_feed,
    )
    return hourly_table.read().drop(PARTITION_DATE)


STREAM_REGION_HOURLY_SQL = f"""
SELECT date_trunc('hour', start_date) AS hour_start, region_name, count(*) AS departures
FROM (SELECT DISTINCT trip_id, start_date, start_station_id FROM {DATED_TRIPS})
LEFT JOIN {STATION_REGIONS} USING (start_station_id)
WHERE trip_id IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
"""


def stream_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily trip totals from a stream of completion signals and return the mart.

    Each date's total counts the trips loaded as of its latest signal, so a newer signal restates
    the total and an older one has no effect.
    """
    namespace = create_scratch_namespace(spark, "mart")
    mart_table = Table(spark, f"{namespace}.sum_total_trips_daily", ("trip_date",))
    completed_refreshes = SignalTable(spark, f"{namespace}.completed_refreshes")
    trips_df = read_source(spark, data_dir, "trips")
    signal_feed = Feed(
        split_by_arrival(read_source(spark, data_dir, "load_signals"), "written_at")
    )
    replay(
        lambda signals_df: loads.publish_on_signal(
            signals_df, trips_df, mart_table, completed_refreshes
        ),
        signal_feed,
    )
    return conform_to_schema(mart_table.read(), loads.SIGNALLED_TOTALS)


STREAM_MART_PUBLISH_SQL = f"""
WITH signalled AS (
    SELECT CAST(try_strptime(split_part(object_name, '/', 3), '%Y%m%d') AS DATE) AS trip_date,
           max(written_at AT TIME ZONE 'UTC') AS signalled_at
    FROM load_signals
    WHERE regexp_full_match(object_name, 'signals/warehouse_load/[0-9]{{8}}/_SUCCESS') GROUP BY ALL
)
SELECT s.trip_date, signalled_at, count(trip_id) AS number_of_trips_daily
FROM signalled s
LEFT JOIN {DATED_TRIPS} t ON t.trip_date = s.trip_date AND loaded_at <= signalled_at
WHERE s.trip_date >= DATE '0001-01-01' GROUP BY ALL
"""


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a stream of charges for duplicate IDs and return the findings.

    Each finding includes the first and last load batch that contained the ID.
    """
    findings_table = keyed_table(
        spark, f"{create_scratch_namespace(spark, 'audit')}.duplicate_charges"
    )
    batch_range_aggs = (
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    charges_df = read_source(spark, data_dir, "dw_charges").select(
        "dw_charge_id", "batch_id"
    )
    partitioner = KeyPartitioner.fit(charges_df, "dw_charge_id")
    replay(
        lambda df: audits.monitor_duplicates(
            df, ["dw_charge_id"], findings_table, partitioner, *batch_range_aggs
        ),
        Feed(split_by_load_batch(charges_df)),
    )
    return findings_table.read().drop(KEY_BLOCK)


STREAM_DUPLICATE_KEYS_SQL = """
SELECT dw_charge_id, count(*) AS n_rows, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id
FROM dw_charges GROUP BY ALL HAVING n_rows > 1
"""


def stream_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the referential integrity of a charge stream against a trip stream.

    A finding is resolved when its trip arrives. Returns the remaining orphan keys with their
    charge count and total amount.
    """
    findings_table = keyed_table(
        spark, f"{create_scratch_namespace(spark, 'audit')}.orphaned_charges"
    )
    total_amount = F.sum("amount_cents").alias("amount_cents")
    charge_batches = split_by_load_batch(read_source(spark, data_dir, "dw_charges"))
    partitioner = KeyPartitioner.fit(read_source(spark, data_dir, "trips"), "trip_id")
    replay(
        lambda charges_df, trips_df: audits.monitor_orphans(
            charges_df, trips_df, findings_table, partitioner, total_amount
        ),
        Feed(
            [batch_df.select("trip_id", "amount_cents") for batch_df in charge_batches]
        ),
        _build_trip_feed(spark, data_dir),
    )
    return findings_table.read().drop(KEY_BLOCK)


STREAM_ORPHAN_KEYS_SQL = """
SELECT trip_id, count(*) AS n, CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM dw_charges ANTI JOIN trips USING (trip_id) WHERE trip_id IS NOT NULL GROUP BY ALL
"""


def stream_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and overlaps per member in a stream of membership periods.

    A late-arriving period can close a gap or introduce an overlap. Returns the members that still
    have gaps or overlaps after the last batch.
    """
    namespace = create_scratch_namespace(spark, "audit")
    periods_table = keyed_table(spark, f"{namespace}.received_periods")
    findings_table = keyed_table(spark, f"{namespace}.period_issues")
    history_df = read_source(spark, data_dir, "dw_member_history")
    partitioner = KeyPartitioner.fit(history_df, "dw_member_id")
    replay(
        lambda df: audits.monitor_periods(
            df, MEMBER_PERIODS, periods_table, findings_table, partitioner
        ),
        Feed(split_by_load_batch(history_df)),
    )
    return findings_table.read().drop(KEY_BLOCK)


STREAM_PERIOD_AUDIT_SQL = f"""
SELECT dw_member_id, count(*) AS n_periods, count(*) FILTER ({IS_OVERLAP}) AS n_overlaps,
       count(*) FILTER ({IS_GAP}) AS n_gaps
FROM {NEXT_STARTS} GROUP BY ALL HAVING n_overlaps + n_gaps > 0
"""


def _build_trip_feed(spark: SparkSession, data_dir: str, *fields: str) -> Feed:
    """Build a feed of trips in arrival order, selecting ``trip_id`` and ``fields``."""
    batches = split_by_arrival(read_source(spark, data_dir, "trips"))
    return Feed([batch_df.select("trip_id", *fields) for batch_df in batches])
