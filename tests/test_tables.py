"""Tests for table write modes and recovery from failed writes."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tallydock.session import configured
from tallydock.sources.day_tables import (
    create_partitioned,
    day_table,
    insert_partitioned,
)
from tallydock.sources.tables import Table, create_namespace
from tests.support import Crash, bag, crash_in

ONE, TWO, THREE = (date(2018, 1, day) for day in (1, 2, 3))


def rows(spark, *values):
    return spark.createDataFrame(list(values), "n bigint, day date")


def with_failing_column(df):
    return df.withColumn(
        "n", F.when(F.col("n") < 0, F.col("n")).otherwise(F.raise_error("boom"))
    )


@pytest.fixture
def daily(spark, namespace):
    table = Table(spark, f"{namespace}.daily", ("day",))
    table.append(rows(spark, (1, ONE), (2, TWO), (3, None)))
    return table


def test_append_creates_namespace_and_preserves_duplicates(spark):
    table = Table(spark, "made_on_first_use.numbers")
    for batch in ([(1, ONE)], [], [(1, ONE)]):
        table.append(rows(spark, *batch))
    assert bag(table.read()) == {(1, ONE): 2}


def test_append_matches_columns_by_name_and_rejects_extra_columns(spark, daily):
    daily.append(rows(spark, (9, ONE)).select("day", "n"))
    assert set(bag(daily.read_partitions([ONE]))) == {(1, ONE), (9, ONE)}
    with pytest.raises(ValueError, match="has the columns"):
        daily.append(rows(spark, (9, ONE)).withColumn("extra", F.lit(1)))


def test_replace_overwrites_data_and_metadata(spark, daily):
    daily.replace(
        rows(spark, (7, THREE)).withColumnRenamed("n", "m"), {"note": "it's \\ new"}
    )
    assert bag(daily.read()) == {(7, THREE): 1}
    assert daily.partitions() == {"2018-01-03"}
    assert daily.properties()["note"] == "it's \\ new"
    daily.replace(rows(spark))
    assert daily.read().columns == ["n", "day"] and daily.read().isEmpty()


def test_replace_can_read_from_target_table(daily):
    for _ in range(3):
        daily.replace(daily.read().filter("n > 1"))
        assert set(bag(daily.read())) == {(2, TWO), (3, None)}


@pytest.mark.parametrize(
    "write", ["append", "replace", "replace_partitions", "rewrite_partitions"]
)
def test_failed_write_leaves_table_unchanged(spark, namespace, daily, write):
    original_rows = bag(daily.read())
    partition_args = [[ONE]] if write.endswith("partitions") else []
    with pytest.raises(SparkRuntimeException, match="boom"):
        getattr(daily, write)(
            with_failing_column(rows(spark, (5, ONE))), *partition_args
        )
    assert bag(daily.read()) == original_rows
    assert [table.name for table in spark.catalog.listTables(namespace)] == ["daily"]


def test_replace_partitions_ignores_other_dates_and_clears_dates_without_rows(
    spark, daily
):
    original_files = (
        daily.read_partitions([None]).select("_metadata.file_path").collect()
    )
    daily.replace_partitions(
        rows(spark, (10, ONE), (30, THREE), (40, None)), [ONE, TWO]
    )
    assert bag(daily.read()) == {(10, ONE): 1, (3, None): 1}
    assert (
        daily.read_partitions([None]).select("_metadata.file_path").collect()
        == original_files
    )


def test_null_partition_can_be_replaced_and_dropped(spark, daily):
    daily.replace_partitions(rows(spark, (30, None)))
    assert bag(daily.read_partitions([None])) == {(30, None): 1}
    daily.drop_partitions([None, THREE])
    assert daily.partitions() == {"2018-01-01", "2018-01-02"}


def test_partition_values_and_column_names_support_special_characters(spark, namespace):
    table = Table(spark, f"{namespace}.odd", ("the key",))
    values = ["a/b=c", "it's", "100%"]
    table.append(
        spark.createDataFrame([(1, value) for value in values], ["a.b", "the key"])
    )
    assert table.partitions() == set(values)
    table.drop_partitions(values[:2])
    assert bag(table.read()) == {(1, "100%"): 1}


def test_externally_created_table_requires_dynamic_partition_overwrite(
    spark, namespace
):
    table = Table(spark, f"{namespace}.foreign", ("day",))
    rows(spark, (1, ONE), (2, TWO)).write.partitionBy("day").saveAsTable(table.name)
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        table.replace_partitions(rows(spark, (10, ONE)))
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace_partitions(rows(spark, (10, ONE)))
    assert set(bag(table.read())) == {(10, ONE), (2, TWO)}


def test_replace_rejects_unmanaged_files_and_external_tables(spark, tmp_path):
    create_namespace(spark, "adopted", str(tmp_path / "a place"))
    table = Table(spark, "adopted.numbers")
    table_path = str(tmp_path / "a place" / "numbers")
    rows(spark, (1, ONE)).write.parquet(table_path)
    with pytest.raises(FileExistsError):
        table.replace(rows(spark, (2, TWO)))
    spark.catalog.createTable(table.name, table_path)
    with pytest.raises(ValueError, match="not a managed table"):
        table.replace(rows(spark, (2, TWO)))
    assert bag(table.read()) == {(1, ONE): 1}


def test_replace_preserves_table_with_same_name_prefix(spark, daily):
    other_table = Table(spark, f"{daily.name}__next_year")
    other_table.append(rows(spark, (1, ONE)))
    daily.replace(rows(spark, (7, THREE)))
    assert bag(other_table.read()) == {(1, ONE): 1}


def test_recover_rolls_back_replace_interrupted_between_renames(
    spark, namespace, daily
):
    original_rows = bag(daily.read())
    with crash_in(Table, "_rename", call=2), pytest.raises(Crash):
        daily.replace(rows(spark, (7, THREE)))
    assert not daily.exists()
    daily.recover()
    assert bag(daily.read()) == original_rows
    daily.replace(rows(spark, (7, THREE)))
    assert [table.name for table in spark.catalog.listTables(namespace)] == ["daily"]


def test_interrupted_partition_rewrite_completes_before_next_write(spark, daily):
    doubled_df = daily.read_partitions([ONE]).withColumn("n", F.col("n") * 2)
    with crash_in(Table, "_overwrite"), pytest.raises(Crash):
        daily.rewrite_partitions(doubled_df, [ONE, None])
    daily.drop_partitions([ONE])
    daily.append(rows(spark, (5, TWO)))
    assert bag(daily.read()) == {(2, ONE): 1, (2, TWO): 1, (5, TWO): 1}


def test_day_table_applies_schema_and_partitions_by_date(spark, namespace):
    table = day_table(spark, f"{namespace}.events")
    end_of_day = datetime(2018, 1, 1, 23, 59, 59, 999_999, tzinfo=UTC)
    events_df = spark.createDataFrame(
        [(end_of_day, 7, 0), (None, 8, 0)], "at timestamp, n int, other int"
    )
    with pytest.raises(AnalysisException):
        insert_partitioned(events_df, table, "at")
    create_partitioned(events_df, table, "at timestamp, n bigint", "at")
    insert_partitioned(events_df, table, "at")
    assert table.read().dtypes == [
        ("at", "timestamp"),
        ("n", "bigint"),
        ("partition_date", "date"),
    ]
    assert bag(table.read().drop("at")) == {(7, ONE): 2, (8, None): 2}
