"""Tests for physical plans: predicate pushdown, column and partition pruning, and shuffles."""

import re
from datetime import date
from types import SimpleNamespace
from unittest import mock

import pytest

from tallydock.operators.counts import day_count_check
from tallydock.queries.catalog import QUERIES
from tallydock.session import configured
from tallydock.sources.folders import create_scratch_folder
from tallydock.sources.tables import Table
from tests.support import data_dir


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(job):
        df = (
            QUERIES[job].run(spark, data_dir("sf0.001"))
            if isinstance(job, str)
            else job
        )
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        yield get_physical_plan


def extract_pushed_date_filters(plan):
    return re.findall(r"(GreaterThanOrEqual|LessThan)\(start_date,", plan)


@pytest.mark.parametrize("job", ["extract_day", "day_count_check"])
def test_run_date_is_pushed_down_as_range_filter(explain, job):
    assert extract_pushed_date_filters(explain(job)) == [
        "GreaterThanOrEqual",
        "LessThan",
    ]


def test_non_contiguous_run_dates_are_pushed_down_as_separate_ranges(spark, explain):
    days = [date(2017, 12, 11), date(2017, 12, 12), date(2018, 1, 21)]
    plan = explain(QUERIES["day_count_check"].run(spark, data_dir("sf0.001"), days))
    assert extract_pushed_date_filters(plan) == ["GreaterThanOrEqual", "LessThan"] * 2


@pytest.mark.parametrize(
    "job, write, bounds",
    [
        ("table_append", "append", [1, 2, 1]),
        ("partitioned_write", "replace_partitions", [2, 2]),
    ],
)
def test_incremental_writes_push_down_date_filters(spark, explain, job, write, bounds):
    with mock.patch.object(
        Table, write, autospec=True, side_effect=getattr(Table, write)
    ) as spy:
        QUERIES[job].run(spark, data_dir("sf0.001"))
    assert [
        len(extract_pushed_date_filters(explain(call.args[1])))
        for call in spy.call_args_list
    ] == bounds


def test_daily_fact_reads_only_required_columns(explain):
    read_schema = re.search(r"ReadSchema: struct<(.*)>", explain("daily_fact"))[1]
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == ["trip_id", "start_date", "start_station_id", "duration_sec"]


def test_daily_count_check_prunes_partitions_and_reads_no_columns(
    spark, namespace, explain
):
    table = Table(spark, f"{namespace}.daily", ("day",))
    table.append(spark.createDataFrame([(1, date(2018, 1, 1))], "n bigint, day date"))
    plan = explain(day_count_check(table.read(), "day", [date(2018, 1, 1)]))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2018-01-01", plan)
    assert "ReadSchema: struct<>" in plan


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("extract_day", 0),
        ("daily_fact", 1),
        ("landing_reconcile", 1),
        ("next_start", 1),
        ("period_overlaps", 1),
        ("period_overlap_counts", 1),
        ("period_coverage", 1),
        ("period_compaction", 1),
        ("charges_as_of_plan", 1),
        ("temporal_orphans", 1),
        ("bike_trip_overlaps", 2),
        ("station_snapshot_diff", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    explain, job, shuffles
):
    plan = explain(job)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_top_n_applies_window_group_limit_before_shuffle(explain):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", explain("top_stations_by_region")
    )


def test_each_line_is_parsed_once(explain):
    assert explain("landing_reconcile").count("regexp_extract_all") == 1


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    fake_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert create_scratch_folder(fake_session, "test").startswith(f"file:{tmp_path}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "test"
        )
