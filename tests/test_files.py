"""Tests for CSV exports and loads, landing shard ingestion, and JDBC reads."""

import csv
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallydock.operators.records import validate_records
from tallydock.plans.merges import batch_table
from tallydock.plans.shard_loads import append_valid_folders, load_with_quarantine
from tallydock.queries.files import JDBC_EXPORT_CSV_SQL, jdbc_export_csv
from tallydock.sources import csv_files, jdbc
from tallydock.sources.bikeshare import read_source
from tallydock.sources.schemas import as_schema
from tallydock.sources.shards import read_shards
from tallydock.sources.tables import Table
from tests.awkward_tables import TEXTS
from tests.support import Crash, assert_matches_sql, bag, crash_in, data_dir

ONE, TWO = date(2018, 1, 1), date(2018, 1, 2)
REGION_FIELDS = [
    {"name": "region_id", "type": "INTEGER", "mode": "REQUIRED"},
    {"name": "name", "type": "string"},
]


def write_landing_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_all_schema_formats_are_equivalent(spark):
    expected = as_schema("region_id bigint not null, name string")
    assert as_schema(REGION_FIELDS) == as_schema(expected) == expected
    assert as_schema(' [{"name": "name", "type": "STRING"}]') == as_schema(
        "name string"
    )


@pytest.mark.parametrize(
    "field", [{"type": "BLOB"}, {"type": "STRING", "mode": "REPEATED"}, {}]
)
def test_schema_rejects_unsupported_field(field):
    with pytest.raises(ValueError, match="Unsupported field"):
        as_schema([{"name": "x", **field}])


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamp = datetime(2024, 1, 1, 1, 2, 3, 123_456)
    typed_values = (
        timestamp.replace(tzinfo=UTC),
        timestamp,
        ONE,
        0.1 + 0.2,
        Decimal("1.50"),
        True,
    )
    df = spark.createDataFrame(
        [(text, *typed_values, text) for text in [*TEXTS, "\ufeffa"]]
        + [(None,) * 8] * 2,
        "a string, t timestamp, w timestamp_ntz, d date, f double, n dec(5,2), b boolean, z string",
    )
    csv_files.export_csv(df, str(tmp_path), shard_rows=1)
    assert bag(csv_files.read_csv(spark, str(tmp_path), df.schema)) == bag(df)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = 'a ",\\\r\n\0'
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(special_chars, repeat=size)
    ]
    df = spark.createDataFrame(
        list(zip(texts, reversed(texts))), "first string, last string"
    )
    csv_files.export_csv(df, str(tmp_path))
    assert bag(csv_files.read_csv(spark, str(tmp_path), df.schema)) == bag(df)


def test_export_writes_standard_csv_shards_and_overwrites_previous_export(
    spark, tmp_path
):
    csv_files.export_csv(spark.range(50).selectExpr("id", "id AS copy"), str(tmp_path))
    records = [(1, 'two\nlines, "quoted"'), (2, "back\\slash"), (3, " pad ")]
    csv_files.export_csv(
        spark.createDataFrame(records).coalesce(1), str(tmp_path), shard_rows=1
    )
    actual = []
    for shard in tmp_path.glob("*.csv"):
        with shard.open(newline="") as shard_file:
            (record,) = csv.reader(shard_file)
        actual.append((int(record[0]), record[1]))
    assert sorted(actual) == records


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        csv_files.export_csv(
            spark.range(1), write_landing_files(tmp_path, {"notes.csv": "mine"})
        )
    assert (tmp_path / "notes.csv").read_text() == "mine"


def test_single_column_export_rejects_null(spark, tmp_path):
    with pytest.raises(Exception, match="Required field a is null"):
        csv_files.export_csv(
            spark.createDataFrame([(None,)], "a string"), str(tmp_path)
        )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "bad",
    [
        *("region_id,name", "2", "2,a,b", ",No id", "2.5,a", '2,"a"b'),
        *(
            '3,North\n4,"East\n5,South\n6,West\n',
            '2,"1',
            '1,5"\n2,"',
            "1,a\r\n2,b\n3,c\r\n",
        ),
    ],
)
@pytest.mark.parametrize("mode", ["replace", "append"])
def test_malformed_record_fails_entire_load(spark, namespace, tmp_path, bad, mode):
    root = write_landing_files(
        tmp_path, {"old/0.csv": "1,03\n", "new/0.csv": "3,West\n", "new/1.csv": bad}
    )
    table = Table(spark, f"{namespace}.regions")
    csv_files.load_csv(f"{root}/old", REGION_FIELDS, table, mode)
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|Required field region_id|new/1.csv"
    ):
        csv_files.load_csv(f"{root}/new", REGION_FIELDS, table, mode)
    assert bag(table.read()) == {(1, "03"): 1}


def test_load_supports_glob_patterns_and_csv_options(spark, namespace, tmp_path):
    root = write_landing_files(
        tmp_path, {"0.csv": "1,a\n", "1.csv": "2,b\n", "2.txt": "id,name\r\n3,c\r\n"}
    )
    table = Table(spark, f"{namespace}.regions")
    for _ in range(2):
        csv_files.load_csv(f"{root}/*.csv", REGION_FIELDS, table, "append")
    assert bag(table.read()) == {(1, "a"): 2, (2, "b"): 2}
    csv_options = {"header": True, "lineSep": "\r\n"}
    csv_files.load_csv(f"{root}/2.txt", REGION_FIELDS, table, "replace", **csv_options)
    assert bag(table.read()) == {(3, "c"): 1}


def test_read_csv_excludes_line_terminators_from_values(spark, tmp_path):
    root = write_landing_files(
        tmp_path,
        {"0.csv": '1,North\r\n2,\r\n3,"a\r\nb\n""c"""\r\n4,last', "1.csv": "5,x"},
    )
    df = csv_files.read_csv(spark, root, REGION_FIELDS)
    assert dict(df.collect()) == {
        1: "North",
        2: None,
        3: 'a\r\nb\n"c"',
        4: "last",
        5: "x",
    }


def test_failed_export_preserves_previous_export(spark, tmp_path):
    csv_files.export_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="source is down"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('source is down')) AS id"
        )
        csv_files.export_csv(failing_df, str(tmp_path))
    assert bag(csv_files.read_export(spark, str(tmp_path), "id bigint")) == {
        (0,): 1,
        (1,): 1,
    }


def test_jdbc_export_runs_custom_query_without_database(spark):
    query = "SELECT name, capacity FROM stations WHERE capacity > 30 AND name <> '{x}';"
    input_dir = data_dir("sf0.01")
    assert_matches_sql(jdbc_export_csv(spark, input_dir, query=query), query, input_dir)


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    root = str(tmp_path)
    schema = "id bigint, name string"

    def write_and_read_snapshots(records, *days):
        csv_files.write_snapshots(spark.createDataFrame(records, schema), root, days)
        return bag(csv_files.read_dated(spark, root, schema))

    assert write_and_read_snapshots([(1, "a")], ONE, TWO) == {
        (1, "a", ONE): 1,
        (1, "a", TWO): 1,
    }
    assert write_and_read_snapshots([(2, "b")], TWO) == {
        (1, "a", ONE): 1,
        (2, "b", TWO): 1,
    }
    assert write_and_read_snapshots([], ONE) == {(2, "b", TWO): 1}
    assert csv_files.read_dated(
        spark, root, schema, days=[ONE, date(2018, 1, 9)]
    ).isEmpty()


def test_record_validation_reports_first_failure(spark):
    # Most of these lines are intentionally malformed.
    expected = {
        '"-1","say ""hi"", ok",2018-01-01': ("loaded", -1, 'say "hi", ok', ONE),
        '1,"",': ("loaded", 1, None, None),
        "1,a": ("bad_shape", None, None, None),
        '1,a"b,': ("bad_shape", None, None, None),
        ",a,": ("bad_id", None, None, None),
        "+1,a,2018-02-30": ("bad_id", None, None, None),
        "1,a,2018-02-30": ("bad_day", None, None, None),
        "1,a,2018-01-01\n": ("bad_day", None, None, None),
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line_text string")
    validated_df = validate_records(
        lines_df, "id bigint not null, name string, day date"
    )
    assert {row[0]: row[1:] for row in validated_df.collect()} == expected


def test_shard_loads_skip_invalid_folders_or_quarantine_invalid_records(
    spark, namespace, tmp_path
):
    files = {
        "a/0.csv": "1,x\r\n",
        "a/1+ é.csv": "1,x",
        "b/0.csv": "2,y\nthree,z\n",
        "b/note": "?",
    }
    lines_df = read_shards(spark, write_landing_files(tmp_path / "landing zone", files))
    valid_folders_table = Table(spark, f"{namespace}.whole")
    raw, quarantine = (
        batch_table(spark, f"{namespace}.{name}") for name in ("raw", "bad")
    )
    assert bag(append_valid_folders(lines_df, REGION_FIELDS, valid_folders_table)) == {
        ("b", 1): 1
    }
    assert bag(valid_folders_table.read()) == {(1, "x"): 2}
    with crash_in(Table, "_insert", call=2), pytest.raises(Crash):
        load_with_quarantine(lines_df, 7, REGION_FIELDS, raw, quarantine)
    load_with_quarantine(lines_df, 7, REGION_FIELDS, raw, quarantine)
    expected = [
        ("a/0.csv", 1, "x", 7),
        ("a/1+ é.csv", 1, "x", 7),
        ("b/0.csv", 2, "y", 7),
    ]
    assert bag(raw.read()) == dict.fromkeys(expected, 1)
    assert bag(quarantine.read()) == {("b/0.csv", "three,z", "bad_region_id", 7): 1}


def test_load_with_quarantine_reads_each_line_once(spark, namespace):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    source_df = spark.createDataFrame([("1,x",), ("two,y",)], "text string").coalesce(1)
    lines_df = source_df.select(counting_udf("text").alias("line_text"))
    raw, quarantine = (
        batch_table(spark, f"{namespace}.{name}") for name in ("raw", "bad")
    )
    load_with_quarantine(lines_df, 1, REGION_FIELDS, raw, quarantine)
    assert (raw.read().count(), quarantine.read().count(), read_count.value) == (
        1,
        1,
        2,
    )


@pytest.fixture(scope="module")
def database(spark):
    """Load the sample stations into embedded Derby, which runs in Spark's JVM and opens no port."""
    url = "jdbc:derby:memory:operations;create=true"
    stations_df = read_source(spark, data_dir("sf0.01"), "stations")
    stations_df.toDF(*map(str.upper, stations_df.columns)).write.jdbc(url, "stations")
    return jdbc.Database(url, connections=4)


@pytest.mark.parametrize("split_column", [None, "capacity"])
def test_jdbc_export_contains_each_row_exactly_once(spark, database, split_column):
    exported_df = jdbc_export_csv(spark, "unused", database, split_column=split_column)
    assert_matches_sql(exported_df, JDBC_EXPORT_CSV_SQL, data_dir("sf0.01"))


def test_partitioned_jdbc_read_uses_all_connections_unless_bounds_are_null(
    spark, database
):
    assert (
        jdbc.read_table(spark, database, "stations", "capacity").rdd.getNumPartitions()
        == 4
    )
    null_capacity_query = "SELECT capacity FROM stations WHERE capacity IS NULL;"
    assert set(
        bag(jdbc.read_query(spark, database, null_capacity_query, "capacity"))
    ) == {(None,)}
