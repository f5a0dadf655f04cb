"""Queries that export tables to CSV and load CSV files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.operators.extracts import extract_day
from tallydock.operators.records import LOADED
from tallydock.plans.merges import batch_table
from tallydock.plans.shard_loads import append_valid_folders, load_with_quarantine
from tallydock.queries.shared_sql import DATED_TRIPS, VALIDATED_LINES, RECORD_FIELDS
from tallydock.sources import csv_files, jdbc, shards
from tallydock.sources.bikeshare import STATIONS, TRIP_RECORD, TRIPS, read_source
from tallydock.sources.csv_files import SNAPSHOT_DATE
from tallydock.sources.folders import create_scratch_folder
from tallydock.sources.schemas import as_schema
from tallydock.sources.tables import Table, create_scratch_namespace

STATION_FIELDS_JSON = """[
    {"name": "station_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "name", "type": "STRING", "mode": "NULLABLE"},
    {"name": "region_id", "type": "STRING", "mode": "NULLABLE"},
    {"name": "capacity", "type": "INTEGER", "mode": "NULLABLE"}
]"""


def jdbc_export_csv(
    spark: SparkSession,
    data_dir: str,
    database: jdbc.Database | None = None,
    query: str = "SELECT station_id, name, region_id, capacity FROM stations",
    split_column: str | None = "capacity",
) -> DataFrame:
    """Query the operational station table, export the result to CSV and read it back.

    The JDBC read is partitioned by ``split_column`` across multiple connections. Without a
    ``database``, the query runs against the copy of the table in ``data_dir``.
    """
    if database is None:
        table_copies = {"stations": read_source(spark, data_dir, "stations")}
        result = jdbc.query_table_copies(spark, query, table_copies)
    else:
        result = jdbc.read_query(spark, database, query, split_column)
    export_dir = create_scratch_folder(spark, "stations")
    csv_files.export_csv(result, export_dir)
    declared_fields = {field.name: field for field in as_schema(STATIONS)}
    schema = StructType(
        [declared_fields.get(field.name.lower(), field) for field in result.schema]
    )
    return csv_files.read_export(spark, export_dir, schema)


JDBC_EXPORT_CSV_SQL = "SELECT station_id, name, region_id, capacity FROM stations"


def csv_export_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as headerless CSV shards and read them back.

    The round trip is lossless: it preserves microseconds, line breaks and the distinction between
    nulls and empty strings.
    """
    trips = read_source(spark, data_dir, "trips")
    export_dir = create_scratch_folder(spark, "trips")
    csv_files.export_csv(
        trips, export_dir, shard_rows=csv_files.compute_shard_rows(trips)
    )
    return csv_files.read_export(spark, export_dir, TRIPS)


CSV_EXPORT_SHARDED_SQL = f"SELECT * EXCLUDE (trip_date) FROM {DATED_TRIPS}"


def csv_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station exports from CSV, overwriting the table on each load.

    Writes every export to CSV, then loads the earliest once and the latest twice, using a JSON
    schema definition. The returned table contains a single copy of the latest export.
    """
    exports = read_source(spark, data_dir, "station_exports")
    root = create_scratch_folder(spark, "exports")
    csv_files.export_dated(exports, root, "export_date")
    table = Table(spark, f"{create_scratch_namespace(spark, 'raw')}.stations")
    earliest_date, latest_date = exports.agg(
        F.min("export_date"), F.max("export_date")
    ).first()
    for export_date in (earliest_date, latest_date, latest_date):
        folders = (
            [csv_files.dated_folder(root, export_date, "export_date")]
            if export_date
            else []
        )
        csv_files.load_csv(folders, STATION_FIELDS_JSON, table, "replace")
    return table.read()


CSV_LOAD_REPLACE_SQL = """
SELECT station_id, name, region_id, capacity FROM station_exports
WHERE export_date = (SELECT max(export_date) FROM station_exports)
"""


def dated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV snapshot of the stations per run date and read all snapshots as one table.

    The latest snapshot is written twice, which must not affect the others. ``snapshot_date`` is
    derived from the partition directory name.
    """
    exports = read_source(spark, data_dir, "station_exports")
    root = create_scratch_folder(spark, "copies")
    csv_files.export_dated(
        exports.withColumnRenamed("export_date", SNAPSHOT_DATE), root
    )
    latest_date = exports.agg(F.max("export_date")).first()[0]
    if latest_date:
        stations = extract_day(exports, "export_date", latest_date).drop("export_date")
        csv_files.write_snapshots(stations, root, [latest_date])
    snapshots = csv_files.read_dated(spark, root, STATIONS)
    return snapshots.select(SNAPSHOT_DATE, *as_schema(STATIONS).names)


DATED_SNAPSHOT_SQL = """
SELECT export_date AS snapshot_date, station_id, name, region_id, capacity FROM station_exports
"""


def csv_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed trip shards to a raw table, all-or-nothing per folder.

    A folder with any invalid record is rejected and logged, and the other folders still load.
    Returns the stored table, including duplicates.
    """
    root = create_scratch_folder(spark, "shards")
    shards.unpack_lines(read_source(spark, data_dir, "trip_lines"), root)
    table = Table(spark, f"{create_scratch_namespace(spark, 'raw')}.trips")
    append_valid_folders(shards.read_unpacked(spark, root), TRIP_RECORD, table)
    return table.read()


CSV_LOAD_APPEND_SQL = f"""
SELECT {RECORD_FIELDS} FROM {VALIDATED_LINES}
QUALIFY bool_and(verdict = 'loaded') OVER (PARTITION BY regexp_extract(file_path, '(?s)^.*/'))
"""


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the trip shards and quarantine the invalid ones.

    Returns one row per input line, identified by file path and line number. ``verdict`` is either
    ``loaded``, with the typed fields populated, or the line's first validation error.
    """
    namespace = create_scratch_namespace(spark, "raw")
    raw_table, quarantine_table = (
        batch_table(spark, f"{namespace}.{name}") for name in ("trips", "bad_lines")
    )
    lines = read_source(spark, data_dir, "trip_lines")
    load_with_quarantine(lines, 1, TRIP_RECORD, raw_table, quarantine_table)
    return (
        raw_table.read()
        .withColumn("verdict", F.lit(LOADED))
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .select("file_path", "line_no", "verdict", *as_schema(TRIP_RECORD).names)
    )


CSV_LOAD_QUARANTINE_SQL = f"""
WITH judged AS {VALIDATED_LINES}
SELECT file_path, line_no, verdict, {RECORD_FIELDS} FROM judged WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT file_path, line_no, verdict FROM judged WHERE verdict <> 'loaded'
"""
