"""Tests for streaming job state across micro-batches and recovery from uncommitted batches."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tallydock.operators.periods import PeriodSpec
from tallydock.plans.merges import KEY_BLOCK, KeyPartitioner, batch_table, keyed_table
from tallydock.sources.shards import read_shards
from tallydock.sources.signals import SignalTable
from tallydock.sources.tables import Table
from tallydock.streaming import audits, loads
from tallydock.streaming.replay import Feed, ShardFeed, replay
from tallydock.streaming.sinks import Upserter, run_available_now
from tests.support import bag, crash_in, list_partition_files, unreadable


def make_feed(spark, schema, *batches):
    return Feed([spark.createDataFrame(batch, schema).coalesce(1) for batch in batches])


def collect_table_snapshots(spark, writer, checkpoint, table, *feeds):
    """Process each batch and yield the sorted rows of ``table`` after each one."""
    for batches in zip(*(feed.batches for feed in feeds)):
        for feed, batch in zip(feeds, batches):
            feed.deliver(batch)
        run_available_now(spark, writer, str(checkpoint))
        yield sorted(bag(table.read().drop(KEY_BLOCK)).elements(), key=str)


def test_duplicate_is_reported_in_batch_where_key_repeats(spark, namespace, tmp_path):
    findings = keyed_table(spark, f"{namespace}.findings")
    key_feed = make_feed(
        spark, "key string", [("a",), (None,)], [("a",), ("b",)], [(None,), ("a",)]
    )
    writer = audits.monitor_duplicates(
        key_feed.stream(), ["key"], findings, KeyPartitioner("key")
    )
    snapshots = collect_table_snapshots(spark, writer, tmp_path, findings, key_feed)
    assert list(snapshots) == [[], [("a", 2)], [("a", 3), (None, 2)]]


def test_orphan_finding_is_removed_when_parent_arrives(spark, namespace, tmp_path):
    findings = keyed_table(spark, f"{namespace}.findings")
    child_feed = make_feed(spark, "id bigint", [(1,), (1,), (None,)], [(2,)])
    parent_feed = make_feed(spark, "id bigint", [(2,)], [(1,)])
    writer = audits.monitor_orphans(
        child_feed.stream(), parent_feed.stream(), findings, KeyPartitioner("id", 1)
    )
    assert list(
        collect_table_snapshots(
            spark, writer, tmp_path, findings, child_feed, parent_feed
        )
    ) == [[(1, 2)], []]


def test_late_period_closes_gap_or_creates_overlap(spark, namespace, tmp_path):
    def make_period(start_day, end_day):
        return None, date(2018, 1, start_day), date(2018, 1, end_day)

    findings = keyed_table(spark, f"{namespace}.findings")
    state_table = keyed_table(spark, f"{namespace}.received")
    batches = (
        [make_period(1, 5), make_period(20, 25)],
        [make_period(5, 20)],
        [make_period(24, 26)],
    )
    feed = make_feed(spark, "id bigint, start_dttm date, end_dttm date", *batches)
    spec = PeriodSpec(["id"])
    writer = audits.monitor_periods(
        feed.stream(), spec, state_table, findings, KeyPartitioner("id", 9)
    )
    snapshots = collect_table_snapshots(spark, writer, tmp_path, findings, feed)
    assert list(snapshots) == [[(None, 2, 0, 1)], [], [(None, 4, 1, 0)]]


@pytest.mark.parametrize("audit", ["duplicates", "orphans", "periods"])
def test_small_batch_reads_only_affected_partitions(spark, namespace, tmp_path, audit):
    findings, state_table = (
        keyed_table(spark, f"{namespace}.{name}") for name in ("found", "kept")
    )
    rows = [(key, date(2018, 1, 1), date(2018, 1, 9)) for key in range(1000, 1160)]
    feed = make_feed(
        spark, "id bigint, start_dttm date, end_dttm date", rows * 2, rows[-1:]
    )
    partitioner = KeyPartitioner.fit(feed.batches[0], "id")
    stream = feed.stream()
    spec = PeriodSpec(["id"])
    writer = {
        "duplicates": lambda: audits.monitor_duplicates(
            stream, ["id"], findings, partitioner
        ),
        "orphans": lambda: audits.monitor_orphans(
            stream, stream.filter("id < 0"), findings, partitioner
        ),
        "periods": lambda: audits.monitor_periods(
            stream, spec, state_table, findings, partitioner
        ),
    }[audit]()
    assert (
        len(next(collect_table_snapshots(spark, writer, tmp_path, findings, feed)))
        == 160
    )
    unaffected_partitions = findings.partitions() - {str(1159 // partitioner.span)}
    assert len(unaffected_partitions) >= 15
    feed.deliver(feed.batches[1])
    with unreadable(
        [table for table in (findings, state_table) if table.exists()],
        unaffected_partitions,
    ):
        run_available_now(spark, writer, str(tmp_path))
    assert Counter(row[1] for row in findings.read().collect()) == {2: 159, 3: 1}


def test_fact_batch_retry_is_idempotent(spark, namespace, tmp_path):
    fact = Table(spark, f"{namespace}.fact", ("trip_date",))
    schema = "trip_id bigint, start_date timestamp, start_station_id string, duration_sec bigint"
    trip_feed = make_feed(
        spark, schema, [(1, datetime(2018, 1, 1, tzinfo=UTC), None, 10)]
    )
    writer = loads.maintain_daily_fact(trip_feed.stream(), fact)
    trip_feed.deliver(trip_feed.batches[0])
    with crash_in(Upserter, "apply", afterwards=True), pytest.raises(
        Exception, match="Crash"
    ):
        run_available_now(spark, writer, str(tmp_path))
    restarted_writer = loads.maintain_daily_fact(trip_feed.stream(), fact)
    snapshots = collect_table_snapshots(
        spark, restarted_writer, tmp_path, fact, trip_feed
    )
    assert list(snapshots) == [[(None, 2, 20, 10.0, date(2018, 1, 1))]]


def test_each_landed_file_is_ingested_exactly_once(spark, namespace, tmp_path):
    raw = loads.ingest_table(spark, f"{namespace}.raw")
    quarantine = batch_table(spark, f"{namespace}.quarantine")
    landing_dir = tmp_path / "landing"
    checkpoint = str(tmp_path / "progress")
    landing_dir.mkdir()
    writer = loads.ingest_trips(
        read_shards(spark, str(landing_dir), streaming=True), raw, quarantine
    )
    # The second line is intentionally malformed.
    (landing_dir / "0.csv").write_text("1,2018-01-01 08:00:00,42,Hub,60\nbroken\n")
    with crash_in(loads, "together", afterwards=True), pytest.raises(
        Exception, match="Crash"
    ):
        run_available_now(spark, writer, checkpoint)
    (landing_dir / "1.csv").write_text("1,2018-01-01 08:00:00,42,Hub,60\n")
    run_available_now(spark, writer, checkpoint)
    assert bag(raw.read().select("file_path", "trip_id")) == {
        ("0.csv", 1): 1,
        ("1.csv", 1): 1,
    }
    assert bag(quarantine.read().select("file_path", "line_text")) == {
        ("0.csv", "broken"): 1
    }


def test_replay_handles_empty_first_batch(spark, namespace):
    raw = loads.ingest_table(spark, f"{namespace}.raw")
    quarantine = batch_table(spark, f"{namespace}.quarantine")
    lines_df = spark.createDataFrame([("", "1,,,,")], ["file_path", "line_text"])
    shard_feed = ShardFeed([lines_df.limit(0), lines_df])
    replay(lambda stream: loads.ingest_trips(stream, raw, quarantine), shard_feed)
    assert bag(raw.read().select("file_path", "trip_id")) == {("", 1): 1}


def test_only_newer_signal_updates_published_partition(spark, namespace, tmp_path):
    def make_timestamp(day):
        return datetime(2018, 1, day, tzinfo=UTC)

    mart = Table(spark, f"{namespace}.mart", ("trip_date",))
    published_signals = SignalTable(spark, f"{namespace}.published")
    trip_rows = [(1, make_timestamp(1), make_timestamp(day)) for day in (2, 3, 4)]
    trips_df = spark.createDataFrame(trip_rows, ["trip_id", "start_date", "loaded_at"])
    batches = (
        [("signals/warehouse_load/20180101/_SUCCESS", make_timestamp(day))]
        for day in (3, 2, 4)
    )
    log_feed = make_feed(spark, "object_name string, written_at timestamp", *batches)
    writer = loads.publish_on_signal(
        log_feed.stream(), trips_df, mart, published_signals
    )
    snapshots = collect_table_snapshots(spark, writer, tmp_path, mart, log_feed)
    initial, after_older, after_newer = [
        (total, list_partition_files(mart, day)) for ((_, total, day),) in snapshots
    ]
    assert (initial[0], after_newer[0]) == (2, 3) and after_older == initial
    assert published_signals.dates() == {date(2018, 1, 1)}
