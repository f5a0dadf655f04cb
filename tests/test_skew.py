"""Tests that skew-aware operators match standard results and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tallydock.operators import ordered
from tallydock.operators.ordered import KeyOrder
from tallydock.operators.periods import PeriodSpec, with_next_start
from tallydock.operators.temporal import as_of_join
from tallydock.session import MIN_TASK_ROWS, configured
from tallydock.skew import hot_keys, repeat_rows, salted_join, salted_rebalance
from tests.support import LARGE_TABLE_CONF, bag

NUM_ROWS = 600_000


@pytest.fixture
def many_tasks(spark):
    settings = {
        MIN_TASK_ROWS: 1_000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        yield


def make_skewed_periods(spark, hot_key, identical_bounds):
    """Generate periods where a third of the rows have ``hot_key``.

    If ``identical_bounds`` is true, those rows also share the same start and end times.
    """
    is_hot = F.col("id") % 3 == 0
    start_seconds = F.when(is_hot & F.lit(identical_bounds), 0).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id") % 50_000).alias("key"),
        F.timestamp_seconds(start_seconds).alias("start_dttm"),
        F.timestamp_seconds(start_seconds + 5).alias("end_dttm"),
    )


def assert_balanced(df):
    """Assert that ``df`` has ``NUM_ROWS`` rows and each partition holds under 20% of them."""
    task_df = df.select(
        F.spark_partition_id().alias("task"), F.hash(*df.columns).alias("hash")
    )
    counts = [
        row[1]
        for row in task_df.groupBy("task").agg(F.count("*"), F.max("hash")).collect()
    ]
    assert sum(counts) == NUM_ROWS
    assert max(counts) < NUM_ROWS / 5


@pytest.mark.parametrize("seed", range(3))
def test_sliced_scan_matches_standard_window(spark, seed):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", "hot", None, "warm", f"cold {n}"]),
            rng.choice([None, n % 9]),
            n,
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, at int, n int")
    base_order = KeyOrder(["key"], ["at", "n"])
    with configured(spark, LARGE_TABLE_CONF):
        sliced_order = KeyOrder.fit(df, base_order.keys, base_order.order)
    assert sliced_order.most_cuts > 4 and not sliced_order.has_heavy_ties
    value = F.when(F.col("n") % 3 > 0, F.hash("n"))
    exprs = {
        "next": ordered.lead_value(value),
        "previous": ordered.lag_value(value),
        "total": ordered.running_sum("n"),
        "highest": ordered.running_max(value),
        "lowest": ordered.running_min(value),
        "overall": ordered.overall_max(value),
    }
    # Filter out a range of the sort key so that some slices are empty.
    filtered_df = df.filter("at IS NULL OR at > 5")
    assert bag(sliced_order.scan(filtered_df, **exprs)) == bag(
        base_order.scan(filtered_df, **exprs)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, how):
    rows = [(key, n) for n in range(30) for key in (1, 2, None, n)]
    left = spark.createDataFrame(rows, "k int, n int")
    right = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (7, "d")], "k int, s string"
    )
    with configured(spark, LARGE_TABLE_CONF):
        hot_keys_df = hot_keys(left, ["k"])
        assert {row.k for row in hot_keys_df.collect()} == {1, 2, None}
        assert bag(salted_join(left, right, ["k"], how, hot_keys_df)) == bag(
            left.join(right, "k", how)
        )


def test_repeat_rows_produces_exact_counts(spark):
    counts = {"none": 0, "once": 1, "a chunk": 65_536, "several chunks": 150_000}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, n bigint"), "n"
    )
    assert {"none": 0, **dict(repeated_df.groupBy("name").count().collect())} == counts


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("hot_key, copies", [(-1, False), (None, True)])
class TestAThirdOfAllRowsInOneKey:
    def test_next_start(self, spark, hot_key, copies):
        assert_balanced(
            with_next_start(
                make_skewed_periods(spark, hot_key, copies), PeriodSpec(["key"])
            )
        )

    def test_as_of_join(self, spark, hot_key, copies):
        history_df = make_skewed_periods(spark, hot_key, copies)
        events_df = history_df.select("key", F.col("start_dttm").alias("at"))
        assert_balanced(
            as_of_join(events_df, "at", history_df, PeriodSpec(["key"]), [])
        )

    def test_lookup_join(self, spark, hot_key, copies):
        df = make_skewed_periods(spark, hot_key, copies)
        key_counts_df = df.groupBy("key").count()
        assert_balanced(
            salted_join(df, key_counts_df, ["key"], "left", hot_keys(df, ["key"]))
        )

    def test_partitioned_write(self, spark, hot_key, copies):
        assert_balanced(
            salted_rebalance(make_skewed_periods(spark, hot_key, copies), ["key"])
        )
