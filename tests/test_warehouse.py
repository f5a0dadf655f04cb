"""Tests for reruns, failure recovery and completion signals in the daily load and mart refresh."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallydock.plans.daily_load import DailyLoad
from tallydock.plans.mart import (
    get_pending_dates,
    read_mart,
    refresh_mart,
    get_stale_dates,
)
from tallydock.plans.warehouse import Warehouse
from tallydock.sources.bikeshare import REGIONS, STATIONS
from tallydock.sources.declared import Source
from tallydock.sources.signals import (
    SignalTable,
    parse_logged_signals,
    get_dates_signalled_in_time,
)
from tallydock.sources.tables import Table
from tallydock.streaming.loads import publish_loads
from tallydock.streaming.sinks import run_available_now
from tests.awkward_tables import TICK, write_table
from tests.support import Crash, bag, crash_in, list_partition_files

ONE, TWO, THREE = (date(2018, 1, day) for day in (1, 2, 3))
MIDNIGHT = datetime(2018, 1, 2, tzinfo=UTC)


@pytest.fixture
def load(spark, tmp_path):
    trips = [
        (1, MIDNIGHT - timedelta(days=1), "1", "Alpha", 100),
        (2, MIDNIGHT - TICK, "1", "", 201),
        (3, MIDNIGHT - TICK, "1", 'two\nlines, "quoted"', None),
        (None, MIDNIGHT - TICK, None, None, 50),
        (6, MIDNIGHT, "1", "Alpha", 300),
        (7, None, "1", "Alpha", 10),
    ]
    write_table(tmp_path, "trips", [(*trip, *[None] * 5, MIDNIGHT) for trip in trips])
    write_table(
        tmp_path, "stations", [("1", "Alpha", "3", 10), ("2", "Beta", "03", 20)]
    )
    write_table(tmp_path, "regions", [(3, "North"), (9, "Unused")])
    return DailyLoad.from_folder(
        Warehouse.scratch(spark), str(tmp_path), through_csv=False
    )


def read_warehouse_tables(warehouse):
    tables = (
        warehouse.raw_trips,
        warehouse.raw_stations,
        warehouse.raw_regions,
        warehouse.departures,
    )
    return [
        bag(table.read()) for table in (*tables, warehouse.fact, warehouse.dimension)
    ]


def test_load_builds_star_schema_and_signals_only_dates_with_rows(load):
    warehouse = load.warehouse
    report_df = load.run([ONE, TWO, THREE])
    assert set(bag(report_df)) == {
        (ONE, 4, 2, 1, True),
        (TWO, 1, 1, 1, True),
        (THREE, 0, 0, 1, False),
    }
    assert set(bag(warehouse.fact.read_partitions([ONE]))) == {
        ("1", 3, 301, 150.5, ONE),
        (None, 0, 50, 50.0, ONE),
    }
    assert bag(warehouse.dimension.read()) == {("1", "Alpha", "North", 10): 1}
    for _ in range(2):
        assert refresh_mart(warehouse, [ONE, TWO, THREE]) == [ONE, TWO]
    assert bag(read_mart(warehouse)) == {(ONE, 3): 1, (TWO, 1): 1}
    assert (
        warehouse.completed_loads.dates()
        == warehouse.completed_refreshes.dates()
        == {ONE, TWO}
    )


def test_out_of_order_daily_csv_loads_match_direct_backfill(spark, load):
    load.run([ONE, TWO])
    csv_load = replace(load, warehouse=Warehouse.scratch(spark), through_csv=True)
    for day in (TWO, ONE, TWO):
        csv_load.run([day])
    assert read_warehouse_tables(csv_load.warehouse) == read_warehouse_tables(
        load.warehouse
    )


def test_reload_without_trips_removes_partition_and_signal(load):
    load = replace(load, through_csv=True)
    load.run([ONE, TWO])
    replace(load, trips=load.trips.filter("trip_id <> 6")).run([TWO])
    warehouse = load.warehouse
    assert (
        warehouse.raw_trips.partitions()
        == warehouse.fact.partitions()
        == {"2018-01-01"}
    )
    assert warehouse.completed_loads.dates() == {ONE}


def test_empty_dimension_skips_signal_without_rollback(load, caplog):
    report_df = replace(load, regions=load.regions.filter("region_id = 9")).run([ONE])
    assert bag(report_df) == {(ONE, 4, 2, 0, False): 1}
    assert "dim_stations has no rows" in caplog.text
    assert refresh_mart(load.warehouse, [ONE]) == []
    assert read_mart(load.warehouse).isEmpty()


def test_resume_reloads_interrupted_date_and_skips_completed_dates(load):
    warehouse = load.warehouse
    load.run([ONE, TWO])
    expected = read_warehouse_tables(warehouse)
    original_files = list_partition_files(warehouse.fact, ONE) | list_partition_files(
        warehouse.raw_trips, ONE
    )
    with crash_in(DailyLoad, "build_star"), pytest.raises(Crash):
        load.run([TWO])
    assert warehouse.completed_loads.dates() == {ONE}
    assert [row.run_date for row in load.resume([ONE, TWO]).collect()] == [TWO]
    assert read_warehouse_tables(warehouse) == expected
    assert (
        list_partition_files(warehouse.fact, ONE)
        | list_partition_files(warehouse.raw_trips, ONE)
        == original_files
    )
    assert load.resume([ONE, TWO]).isEmpty()


def test_catch_up_detects_correction_with_unchanged_row_count(load):
    load.run([ONE, TWO])
    assert load.catch_up([ONE, TWO]).isEmpty()
    corrected_load = replace(load, trips=load.trips.replace(300, 301, "duration_sec"))
    assert [row.run_date for row in corrected_load.catch_up([ONE, TWO]).collect()] == [
        TWO
    ]
    assert load.warehouse.fact.read_partitions([TWO]).first().sum_duration_sec == 301


def test_mart_signal_is_cleared_during_partition_overwrite(spark):
    warehouse = Warehouse.scratch(spark)
    trip_counts_df = spark.createDataFrame(
        [(ONE, 5), (TWO, 6)], ["trip_date", "number_of_trips_daily"]
    )
    refresh_mart(warehouse, [ONE, TWO], trip_counts_df, {ONE, TWO})
    with crash_in(Table, "replace_partitions"), pytest.raises(Crash):
        refresh_mart(warehouse, [ONE, TWO], trip_counts_df, {TWO})
    assert warehouse.completed_refreshes.dates() == {ONE}


def test_signal_is_accepted_within_seven_days_of_run_start(spark):
    deadline = datetime(2018, 1, 9, 5, tzinfo=UTC)
    log_rows = [
        ("20180101/_SUCCESS", deadline),
        ("20180102/_SUCCESS", deadline + timedelta(days=1) + TICK),
        ("20180103/_SUCCESS.tmp", deadline),
        ("20180104/_SUCCESS", deadline),
    ]
    log_df = spark.createDataFrame(log_rows, ["name", "written_at"]).withColumn(
        "object_name", F.concat(F.lit("signals/warehouse_load/"), "name")
    )
    assert get_dates_signalled_in_time(
        parse_logged_signals(log_df), [ONE, TWO, THREE]
    ) == {ONE}


@pytest.fixture
def declared(spark, namespace, tmp_path):
    """Return source definitions for stations (query), regions (CSV) and trips (catalog table)."""
    base_schema = "trip_id bigint, start_date timestamp, start_station_id string, duration_sec bigint"
    trips_table = Table(spark, f"{namespace}.trips")
    rows = [
        (1, MIDNIGHT - TICK, "1", 60, "Alpha", "2"),
        (2, MIDNIGHT, "1", 90, "Alpha", None),
    ]
    trips_table.append(
        spark.createDataFrame(
            rows, f"{base_schema}, start_station_name string, fare string"
        )
    )
    (tmp_path / "regions.csv").write_bytes(b"3,North,Ada\r\n")
    stations_query = "SELECT 1 AS station_id, 'Alpha' AS name, '3' AS region_id, 9 AS capacity, 0 AS rent"
    return {
        "trips": Source(
            "table",
            trips_table.name,
            f"{base_schema}, start_station_name string, fare int",
        ),
        "regions": Source(
            "csv", str(tmp_path / "regions.csv"), f"{REGIONS}, manager string"
        ),
        "stations": Source("query", stations_query, STATIONS),
    }


def test_declared_sources_load_and_reloaded_date_is_republished(
    spark, declared, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    checkpoint = str(tmp_path / "publisher")
    DailyLoad.from_sources(warehouse, declared).run([ONE, TWO])
    assert bag(warehouse.raw_regions.read()) == {(3, "North", "Ada"): 1}
    assert bag(warehouse.raw_stations.read()) == {("1", "Alpha", "3", 9): 1}
    assert dict(warehouse.raw_trips.read().select("trip_id", "fare").collect()) == {
        1: 2,
        2: None,
    }
    run_available_now(spark, publish_loads(warehouse), checkpoint)
    original_files = list_partition_files(warehouse.mart, ONE)
    trips_table = Table(spark, declared["trips"].location)

    trips_table.append(trips_table.read())
    reload = DailyLoad.from_sources(warehouse, declared)
    reload.load_raw([TWO])
    assert (get_stale_dates(warehouse), get_pending_dates(warehouse)) == ({TWO}, [])
    reload.resume([ONE, TWO])
    assert (get_stale_dates(warehouse), get_pending_dates(warehouse)) == ({TWO}, [TWO])
    with crash_in(SignalTable, "send"), pytest.raises(Exception, match="Crash"):
        run_available_now(spark, publish_loads(warehouse), checkpoint)
    run_available_now(spark, publish_loads(warehouse), checkpoint)
    assert bag(read_mart(warehouse)) == {(ONE, 1): 1, (TWO, 2): 1}
    assert not get_stale_dates(warehouse) and not get_pending_dates(warehouse)
    assert list_partition_files(warehouse.mart, ONE) == original_files


def test_source_violating_declared_schema_is_rejected(spark, declared):
    warehouse = Warehouse.scratch(spark)
    DailyLoad.from_sources(warehouse, declared, through_csv=False).run([ONE])
    original_rows = bag(warehouse.raw_stations.read())
    required_schema = f"{STATIONS} not null"
    for capacity_expr in (
        "0 AS other",
        "'many' AS capacity",
        "2.5 AS capacity",
        "NULL AS capacity",
    ):
        query = (
            f"SELECT '1' AS station_id, 'x' AS name, '3' AS region_id, {capacity_expr}"
        )
        sources = declared | {"stations": Source("query", query, required_schema)}
        with pytest.raises(Exception, match="capacity"):
            DailyLoad.from_sources(warehouse, sources, through_csv=False).run([TWO])
    assert bag(
        warehouse.raw_stations.read()
    ) == original_rows and warehouse.completed_loads.dates() == {ONE}
