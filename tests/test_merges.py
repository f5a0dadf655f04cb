"""Tests for table merges and repairs: idempotency, arbitrary batching, and crash recovery."""

from datetime import UTC, date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallydock.operators.duplicates import keep_greatest, split_duplicate_candidates
from tallydock.operators.extracts import split_at_cutoffs
from tallydock.operators.periods import PeriodSpec, overlaps
from tallydock.plans import merges
from tallydock.plans.compaction import (
    append_by_delivery,
    compact,
    get_partition_file_stats,
)
from tallydock.plans.repairs import deduplicate_table, repair_history
from tallydock.plans.screening import validate_and_quarantine, build_trip_rules
from tallydock.queries import merges as jobs
from tallydock.sources.bikeshare import read_source
from tallydock.sources.folders import Spool
from tallydock.sources.tables import Table
from tests.support import (
    Crash,
    assert_matches_sql,
    bag,
    crash_in,
    data_dir,
    list_partition_files,
    unreadable,
)

ONE, TWO, THREE = (date(2018, 1, day) for day in (1, 2, 3))


def trips(spark, *days_and_durations):
    rows = [
        (1, datetime(2018, 1, day, tzinfo=UTC), None, sec)
        for day, sec in days_and_durations
    ]
    schema = "trip_id bigint, start_date timestamp, start_station_id string, duration_sec bigint"
    return spark.createDataFrame(rows, schema)


def test_fact_merge_retry_does_not_double_count(spark, namespace):
    fact = Table(spark, f"{namespace}.fact", ("trip_date",))
    applied_batches = merges.batch_table(spark, f"{namespace}.applied")
    merges.merge_fact(
        trips(spark, (1, 10), (2, 10), (2, None)), 1, fact, applied_batches
    )
    files_before = list_partition_files(fact, ONE)
    with crash_in(Table, "replace_partitions"), pytest.raises(Crash):
        merges.merge_fact(trips(spark, (2, 20)), 2, fact, applied_batches)
    assert applied_batches.partitions() == {"1"}
    merges.merge_fact(trips(spark, (2, 60)), 3, fact, applied_batches)
    merges.merge_fact(trips(spark, (2, 20)), 2, fact, applied_batches)
    totals_df = fact.read().select(
        "trip_date", "total_trips", "avg_duration_sec", "last_batch"
    )
    assert set(bag(totals_df)) == {(ONE, 1, 10.0, 1), (TWO, 4, 30.0, 3)}
    assert list_partition_files(fact, ONE) == files_before


def test_upsert_keeps_latest_version_and_rewrites_only_affected_partitions(
    spark, namespace
):
    table = merges.keyed_table(spark, f"{namespace}.latest")
    quarantine = merges.batch_table(spark, f"{namespace}.keyless")
    boundary_key = 10

    def upsert(batch_id, *rows, span=boundary_key):
        batch_df = spark.createDataFrame(
            list(rows), "id bigint, version int, note string"
        )
        partitioner = merges.KeyPartitioner("id", span)
        merges.upsert_latest(
            batch_df, batch_id, partitioner, ["version"], table, quarantine
        )

    upsert(2, (1, 2, None), (boundary_key, 1, "far"))
    files_before = list_partition_files(table, 1)
    for _ in range(2):
        upsert(1, (1, 1, "older"), (2, 1, "new"), (None, 1, "keyless"))
    stored_df = table.read().drop(merges.KEY_BLOCK)
    assert bag(stored_df) == {
        (1, 2, None): 1,
        (2, 1, "new"): 1,
        (boundary_key, 1, "far"): 1,
    }
    assert bag(quarantine.read()) == {(None, 1, "keyless", 1): 1}
    assert list_partition_files(table, 1) == files_before
    with pytest.raises(ValueError, match="not laid out"):
        upsert(3, span=5)


def upsert_versions(table, *rows):
    batch_df = table.spark.createDataFrame(
        list(rows), "id bigint, version int, note string"
    )
    quarantine = merges.batch_table(table.spark, f"{table.name}_keyless")
    merges.upsert_latest(
        batch_df, 1, merges.KeyPartitioner("id", 100), ["version"], table, quarantine
    )


def test_upsert_ranks_only_rows_with_duplicate_keys(spark, namespace):
    table = merges.keyed_table(spark, f"{namespace}.latest")
    ranked_row_counts = []
    rows = {key: (key, 1, "first") for key in range(0, 600, 2)}
    upsert_versions(table, *rows.values())
    changes = {key: (key, 2, None) for key in (*range(0, 600, 100), 1, 601)}

    def keep_greatest_spy(df, *args):
        ranked_row_counts.append(df.count())
        return keep_greatest(df, *args)

    with mock.patch.object(merges, "keep_greatest", keep_greatest_spy):
        upsert_versions(table, *changes.values())
    assert ranked_row_counts[-1] == 12
    assert bag(table.read().drop(merges.KEY_BLOCK)) == dict.fromkeys(
        (rows | changes).values(), 1
    )


@pytest.mark.usefixtures("either_size")
def test_upsert_does_not_rewrite_unchanged_partitions(spark, namespace):
    table = merges.keyed_table(spark, f"{namespace}.latest")
    upsert_versions(table, (1, 2, None), (2, 2, "b"), (100, 1, "a"), (101, 1, "lone"))
    batch = [(1, 2, None), (2, 1, "older"), (100, 1, "wins the tie")]
    unchanged_files = list_partition_files(table, 0)
    with crash_in(Table, "_apply_pending"), pytest.raises(Crash):
        upsert_versions(table, *batch)
    table.recover()
    rewritten_files = list_partition_files(table, 1)
    upsert_versions(table, *batch)
    assert (list_partition_files(table, 0), list_partition_files(table, 1)) == (
        unchanged_files,
        rewritten_files,
    )
    expected = [(1, 2, None), (2, 2, "b"), (100, 1, "wins the tie"), (101, 1, "lone")]
    assert bag(table.read().drop(merges.KEY_BLOCK)) == dict.fromkeys(expected, 1)


@pytest.mark.usefixtures("either_size")
def test_duplicate_candidates_have_no_false_negatives_at_any_bitmap_load(spark):
    duplicate_keys = [None, -(1 << 63), *range(0, 300, 10)]
    keys = [*duplicate_keys, *duplicate_keys, *range(1, 300, 2)]
    df = spark.createDataFrame(list(enumerate(keys)), "n int, id bigint")
    unique_rows, candidate_rows = map(
        bag, split_duplicate_candidates(df, ["id"], Spool(spark, "test"))
    )
    assert unique_rows + candidate_rows == bag(df)
    assert unique_rows and not {key for _, key in unique_rows} & set(duplicate_keys)


def test_fitted_partitioner_skips_old_partitions_when_upserting_new_trips(
    spark, namespace
):
    table = merges.keyed_table(spark, f"{namespace}.latest")
    quarantine = merges.batch_table(spark, f"{namespace}.keyless")
    trips_df = read_source(spark, data_dir("sf0.01"), "trips").select(
        "trip_id", "loaded_at"
    )
    merges.upsert_latest(
        trips_df,
        1,
        merges.KeyPartitioner.fit(trips_df, "trip_id"),
        [],
        table,
        quarantine,
    )
    *old_partitions, _ = sorted(table.partitions(), key=int)
    count_before = table.read().count()
    latest_df = trips_df.orderBy(F.desc("trip_id")).limit(1)
    batch_df = latest_df.union(
        latest_df.withColumn("trip_id", F.col("trip_id") + (1 << 32))
    )
    with unreadable([table], old_partitions):
        merges.upsert_latest(
            batch_df, 2, merges.KeyPartitioner.of(table), [], table, quarantine
        )
    assert len(old_partitions) >= 15 and table.read().count() == count_before + 1


def test_export_merges_are_independent_of_batch_boundaries(
    spark, namespace, awkward_dir
):
    exports_df = read_source(spark, awkward_dir, "station_exports")
    cutoffs = [date(2017, 1, 1), date(2017, 12, 31), ONE, date(2018, 1, 5)]
    batches = split_at_cutoffs(exports_df, "export_date", cutoffs)
    history, dimension = (
        Table(spark, f"{namespace}.{name}") for name in ("history", "dimension")
    )
    for forward_batch_df, reverse_batch_df in zip(batches, reversed(batches)):
        merges.merge_history(forward_batch_df, jobs.STATION_EXPORTS, history)
        merges.merge_dimension(reverse_batch_df, jobs.STATION_EXPORTS, dimension)
    assert_matches_sql(history.read(), jobs.STATION_HISTORY_MERGE_SQL, awkward_dir)
    assert_matches_sql(dimension.read(), jobs.STATION_DIMENSION_UPSERT_SQL, awkward_dir)
    assert overlaps(history.read(), PeriodSpec(["station_id"])).isEmpty()


def test_history_merge_handles_out_of_order_exports(spark, namespace, awkward_dir):
    exports_df = read_source(spark, awkward_dir, "station_exports")
    history = Table(spark, f"{namespace}.history")
    day = F.dayofmonth("export_date")
    incorrect_df = exports_df.filter(day % 3 == 0).withColumn(
        "name", F.lit("to be corrected")
    )
    for batch_df in (
        incorrect_df,
        *(exports_df.filter(day % 3 == remainder) for remainder in (2, 0, 1)),
    ):
        merges.merge_history(batch_df, jobs.STATION_EXPORTS, history)
    assert_matches_sql(history.read(), jobs.STATION_HISTORY_MERGE_SQL, awkward_dir)


def create_deliveries_table(spark, namespace, *extra_rows):
    table = Table(spark, f"{namespace}.raw", ("day",))
    base_rows = [
        (1, 6, TWO),
        (1, 7, TWO),
        (2, 8, TWO),
        (None, 9, None),
        (None, 3, None),
    ]
    table.append(
        spark.createDataFrame(
            [*base_rows, *extra_rows], "id bigint, arrival bigint, day date"
        )
    )
    return table


@pytest.mark.usefixtures("either_size")
def test_deduplicating_some_partitions_recovers_from_crash_and_skips_clean_ones(
    spark, namespace
):
    table = create_deliveries_table(spark, namespace, (1, 5, ONE), (1, 5, THREE))
    files_before = list_partition_files(table, ONE)
    with crash_in(Table, "_overwrite"), pytest.raises(Crash):
        deduplicate_table(table, "arrival")
    table.drop_partitions([TWO])
    report_df = deduplicate_table(table, "arrival")
    assert set(bag(report_df)) == {
        (ONE, 1, 1, 5),
        (TWO, 2, 2, 8),
        (THREE, 1, 1, 5),
        (None, 1, 1, 3),
    }
    assert list_partition_files(table, ONE) == files_before


def test_deduplicating_most_partitions_recovers_from_crash(spark, namespace):
    table = create_deliveries_table(spark, namespace, (1, 5, ONE))
    files_before = list_partition_files(table, ONE)
    with crash_in(Table, "_rename"), pytest.raises(Crash):
        deduplicate_table(table, "arrival")
    report_df = deduplicate_table(table, "arrival")
    assert set(bag(report_df)) == {(ONE, 1, 1, 5), (TWO, 3, 2, 8), (None, 2, 1, 3)}
    assert list_partition_files(table, ONE) == files_before


def test_deduplicates_external_table_with_duplicates_in_every_partition(
    spark, namespace, tmp_path
):
    spark.sql(
        f"CREATE TABLE {namespace}.raw (id bigint, arrival bigint, day date) USING parquet "
        f"OPTIONS (partitionOverwriteMode = 'dynamic') PARTITIONED BY (day) LOCATION '{tmp_path}'"
    )
    report_df = deduplicate_table(create_deliveries_table(spark, namespace), "arrival")
    assert set(bag(report_df)) == {(TWO, 3, 2, 8), (None, 2, 1, 3)}
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.usefixtures("either_size")
def test_history_repair_is_lossless_and_idempotent(spark, namespace, awkward_dir):
    history_df = read_source(spark, awkward_dir, "dw_member_history")
    period_spec = PeriodSpec(["dw_member_id"])
    table = Table(spark, f"{namespace}.history")
    quarantine = Table(spark, f"{namespace}.set_aside")
    repair_history(history_df, period_spec, ["dw_plan_id"], table, quarantine)
    original_df = (
        table.read()
        .withColumn("end_dttm", F.col("old_end_dttm"))
        .select(*history_df.columns)
    )
    assert bag(original_df) + bag(quarantine.read().select(*history_df.columns)) == bag(
        history_df
    )

    repaired = bag(table.read())
    quarantined = bag(quarantine.read())
    repair_history(history_df, period_spec, ["dw_plan_id"], table, quarantine)
    repair_history(table.read(), period_spec, ["dw_plan_id"], table, quarantine)
    assert bag(table.read()) == repaired
    assert (
        quarantined
        and bag(quarantine.read().drop("old_end_dttm", "repair")) == quarantined
    )


@pytest.mark.usefixtures("either_size")
def test_validation_routes_each_row_to_exactly_one_table(spark, namespace, awkward_dir):
    trips_df, stations_df = (
        read_source(spark, awkward_dir, name) for name in ("trips", "stations")
    )
    accepted = Table(spark, f"{namespace}.good")
    quarantine = Table(spark, f"{namespace}.bad")
    validate_and_quarantine(
        trips_df, build_trip_rules(stations_df), accepted, quarantine
    )
    assert not accepted.read().isEmpty()
    assert bag(accepted.read()) + bag(quarantine.read().drop("failed_rules")) == bag(
        trips_df
    )


def test_compaction_recovers_from_crash_and_skips_already_compact_partitions(
    spark, namespace
):
    table = Table(spark, f"{namespace}.raw", ("day",))
    target_bytes = 100_000
    day_col = F.when(F.col("id") == 0, ONE).when(F.col("id") > 100, TWO)
    df = spark.range(30_000).select(
        F.xxhash64("id").alias("noise"), day_col.alias("day")
    )
    append_by_delivery(table, df, F.pmod("noise", F.lit(12)))
    before = {
        day: (num_files, size)
        for day, num_files, size in get_partition_file_stats(table).collect()
    }
    files_before = list_partition_files(table, ONE)
    with crash_in(Table, "_overwrite"), pytest.raises(Crash):
        compact(table, target_bytes)
    compact(table, target_bytes)
    after = {
        day: num_files
        for day, num_files, _ in get_partition_file_stats(table).collect()
    }
    assert before[TWO][0] >= 12 and after == {
        ONE: 1,
        None: 1,
        TWO: -(-before[TWO][1] // target_bytes),
    }
    assert (
        bag(table.read()) == bag(df)
        and list_partition_files(table, ONE) == files_before
    )
