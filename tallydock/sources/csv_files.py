"""Lossless CSV exports and loads.

The files are standard CSV: a null is an empty field, an empty string is ``""``, quotes are doubled
inside a quoted field, and timestamps are UTC with microsecond precision.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tallydock.functions.columns import to_column
from tallydock.functions.dates import falls_on_dates
from tallydock.skew import salted_rebalance
from tallydock.sources.csv_checks import line_ending
from tallydock.sources.folders import Workspace, count_entries, folder_exists
from tallydock.sources.schemas import (
    Schema,
    as_schema,
    require_non_null,
    get_required_fields,
)
from tallydock.sources.tables import Table

SNAPSHOT_DATE = "snapshot_date"
BYTE_ORDER_MARK = "\ufeff"

# Multiline CSV files are not splittable and are each read by a single task, so keep shards small.
SHARD_ROWS = 1_000_000
_MIN_SHARD_ROWS = 10_000

_DIALECT = {
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_ENTRIES = "{part-*.csv,_SUCCESS,_temporary,.*.crc}"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_csv(
    df: DataFrame, folder: str, header: bool = False, shard_rows: int = SHARD_ROWS
) -> None:
    """Write ``df`` as CSV shards of whole records, overwriting any previous export in ``folder``.

    Raises ``FileExistsError`` if the folder contains other files, so a wrong path cannot lose data.
    New rows are staged before overwriting, so a source failure leaves the previous export intact.
    """
    spark = df.sparkSession
    num_export_entries = count_entries(spark, folder, _EXPORT_ENTRIES)
    if count_entries(spark, folder, "*") > num_export_entries:
        raise FileExistsError(f"{folder} holds something other than an earlier export")
    export_df = _prepare_for_export(df, df.columns)
    with Workspace(spark, "export") as workspace:
        _build_csv_writer(
            workspace.hold(export_df) if num_export_entries else export_df, shard_rows
        ).csv(folder, header=header)


def compute_shard_rows(df: DataFrame) -> int:
    """Return a shard size that lets all cores read the export in parallel. Triggers a count."""
    rows_per_core = math.ceil(
        df.count() / df.sparkSession.sparkContext.defaultParallelism
    )
    return min(SHARD_ROWS, max(_MIN_SHARD_ROWS, rows_per_core))


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    **options: str | bool,
) -> DataFrame:
    """Read external CSV files, folders or glob patterns with a declared schema.

    Quoting is validated eagerly, and line endings must be all LF or all CRLF. Any other malformed
    record, or a null in a required field, fails the job that reads it. ``options`` are passed to
    Spark's CSV reader, e.g. for files with a header or a different separator.
    """
    paths = [paths] if isinstance(paths, str) else paths
    separator = options.get("sep", options.get("delimiter", ","))
    line_separator = line_ending(spark, paths, separator, options.get("quote", '"'))
    return read_export(spark, paths, schema, **{"lineSep": line_separator, **options})


def read_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    **options: str | bool,
) -> DataFrame:
    """Read files written by this module, skipping the quoting validation of :func:`read_csv`."""
    schema = as_schema(schema)
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Use a null sentinel that no file contains, so only unquoted empty fields are read as null.
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.schema(schema).options(
        **{**_DIALECT, **strict_options, **options}
    )
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    return require_non_null(df, get_required_fields(schema))


def load_csv(
    paths: str | Sequence[str],
    schema: Schema,
    table: Table,
    mode: Literal["replace", "append"],
    **options: str | bool,
) -> None:
    """Load CSV files into ``table``. Any bad record fails the load, leaving the table unchanged."""
    writers = {"replace": table.replace, "append": table.append}
    if mode not in writers:
        raise ValueError(f"mode must be one of {sorted(writers)}, not {mode!r}")
    writers[mode](read_csv(table.spark, paths, schema, **options))


def dated_folder(base_path: str, day: date, date_column: str = SNAPSHOT_DATE) -> str:
    """Return the partition path for ``day`` under ``base_path``."""
    return f"{base_path}/{date_column}={day.isoformat()}"


def export_dated(
    df: DataFrame,
    base_path: str,
    date_column: str = SNAPSHOT_DATE,
    days: Sequence[date] | None = None,
    rebalance: bool = True,
) -> None:
    """Write ``df`` as date-partitioned CSV in one pass, using dynamic partition overwrite.

    If ``days`` is given, exactly those partitions are overwritten, clearing any with no new rows.
    ``rebalance`` repartitions by date first to reduce the number of output files.
    """
    dates_to_clear: set[date] = set()
    if days is not None:
        df = df.filter(falls_on_dates(df, date_column, days))
        dates_to_clear = set(
            _get_exported_dates(df.sparkSession, base_path, date_column, days)
        )
    if dates_to_clear:
        dates_to_clear -= {
            row[0] for row in df.select(to_column(date_column)).distinct().collect()
        }
    data_columns = [name for name in df.columns if name != date_column]
    if rebalance:
        df = salted_rebalance(df, [date_column])
    writer = _build_csv_writer(_prepare_for_export(df, data_columns), SHARD_ROWS)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(date_column).csv(
        base_path
    )
    for day in dates_to_clear:
        export_csv(
            df.drop(date_column).limit(0), dated_folder(base_path, day, date_column)
        )


def write_snapshots(df: DataFrame, base_path: str, run_dates: Sequence[date]) -> None:
    """Write a snapshot of ``df`` for each run date, overwriting that date's existing snapshot."""
    days = sorted(set(run_dates))
    snapshot_date = F.explode(
        F.lit([day.isoformat() for day in days]).cast("array<date>")
    )
    export_dated(df.withColumn(SNAPSHOT_DATE, snapshot_date), base_path, days=days)


def read_dated(
    spark: SparkSession,
    base_path: str,
    schema: Schema,
    date_column: str = SNAPSHOT_DATE,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Read all date partitions, or only those in ``days``, including the partition column."""
    partitioned_schema = StructType(
        [*as_schema(schema), StructField(date_column, DateType())]
    )
    if days is None:
        return read_export(spark, base_path, partitioned_schema)
    exported_dates = _get_exported_dates(spark, base_path, date_column, days)
    partition_paths = [
        dated_folder(base_path, day, date_column) for day in exported_dates
    ]
    return read_export(spark, partition_paths, partitioned_schema, basePath=base_path)


def _get_exported_dates(
    spark: SparkSession, base_path: str, date_column: str, days: Iterable[date]
) -> list[date]:
    return [
        day
        for day in sorted(set(days))
        if folder_exists(spark, dated_folder(base_path, day, date_column))
    ]


def _prepare_for_export(df: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """Reject nulls in single-column exports, as they would become blank lines that readers skip."""
    return require_non_null(df, data_columns) if len(data_columns) == 1 else df


def _build_csv_writer(df: DataFrame, shard_rows: int) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        **_DIALECT,
        # Using the BOM as the comment character quotes a leading BOM, so readers do not strip it.
        comment=BYTE_ORDER_MARK,
        timestampFormat=_TIME_FORMAT,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=shard_rows,
    )
