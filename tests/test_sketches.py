"""Test sketch estimates against exact results on sample and edge-case tables."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallydock.operators import sketches
from tallydock.plans.key_filters import probe_key_filter, store_key_filter
from tallydock.queries import profiles
from tallydock.sources.tables import Table
from tests.awkward_tables import write_empty_tables
from tests.support import bag, data_dir


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "sample" else awkward_dir


def values(folder, table, column):
    return pq.read_table(f"{folder}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for key in profiles.CHARGE_KEYS:
        batch_ids, key_values = (
            values(folder, "dw_charges", column) for column in ("batch_id", key)
        )
        for batch_id, value in zip(batch_ids, key_values):
            groups[key, "batch", batch_id].append(value)
            groups[key, "table", None].append(value)
    actual = profiles.approx_key_uniqueness(spark, folder).collect()
    assert Counter(row[:3] for row in actual) == Counter(groups.keys())
    for row in actual:
        non_null_values = [value for value in groups[row[:3]] if value is not None]
        assert row.key_rows == len(non_null_values)
        assert row.distinct_estimate == pytest.approx(
            len(set(non_null_values)), rel=0.05, abs=2
        )


def test_empty_table_has_no_distinct_keys(spark, tmp_path):
    write_empty_tables(tmp_path)
    result_df = profiles.approx_key_uniqueness(spark, str(tmp_path))
    assert bag(result_df) == Counter(
        (key, "table", None, 0, 0) for key in profiles.CHARGE_KEYS
    )


def test_approx_hot_keys_are_within_tolerance(spark, folder):
    actual = profiles.approx_hot_keys(spark, folder).collect()
    for key in (*profiles.CHARGE_KEYS, "trip_id"):
        counts = Counter(
            value for value in values(folder, "dw_charges", key) if value is not None
        )
        total = counts.total()
        estimates = {
            row.key_value: row.rows_estimate for row in actual if row.key_column == key
        }
        assert {value for value, n in counts.items() if n >= 0.005 * total} <= set(
            estimates
        )
        for value, estimate in estimates.items():
            assert counts[value] >= 0.003 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_approx_orphan_screen_reports_only_true_orphans_with_high_recall(spark, folder):
    known_ids = {None, *values(folder, "trips", "trip_id")}
    orphans = Counter(
        key for key in values(folder, "dw_charges", "trip_id") if key not in known_ids
    )
    actual = dict(profiles.approx_orphan_screen(spark, folder).collect())
    assert actual.items() <= orphans.items()
    assert len(orphans) - len(actual) <= max(2, 0.03 * len(orphans))


@pytest.mark.usefixtures("either_size")
def test_approx_duration_quantiles_are_within_rank_tolerance(spark, folder):
    durations = defaultdict(list)
    columns = (
        values(folder, "trips", name) for name in ("start_station_id", "duration_sec")
    )
    for station_id, duration in zip(*columns):
        if duration is not None:
            durations[station_id].append(duration)
    actual = profiles.approx_duration_quantiles(spark, folder).collect()
    assert len(actual) == len(durations)
    for station_id, n, *estimates in actual:
        sorted_durations = sorted(durations[station_id])
        assert n == len(sorted_durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in sorted_durations[max(min_rank, 1) - 1 : max_rank]


def test_key_filter_at_capacity_reports_only_true_orphans_with_high_recall(
    spark, namespace
):
    table = Table(spark, f"{namespace}.filter")
    store_key_filter(spark.range(200_000).select(F.col("id").cast("int")), "id", table)
    orphans_df = probe_key_filter(spark.range(400_000), "id", table)
    min_orphan_id, orphan_count = orphans_df.agg(F.min("id"), F.count("*")).first()
    assert min_orphan_id >= 200_000 and orphan_count > 0.999 * 200_000


def test_merging_saturated_sketches_preserves_frequent_values(spark):
    id_col = F.col("id")
    key_col = (
        F.when(id_col % 200 == 0, -1).when(id_col % 400 == 1, -2).otherwise(id_col)
    )
    df = spark.range(1_000_000, numPartitions=40).select(key_col.alias("key"))
    (row,) = sketches.estimate_frequent_values(
        df, ["key"], share=0.004, error=0.0005
    ).collect()
    assert row.key_value == -1 and abs(row.rows_estimate - 5_000) <= 500
