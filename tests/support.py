"""Shared test helpers."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.session import MAX_BROADCAST_BYTES, MIN_TASK_ROWS
from tallydock.sources.bikeshare import SCHEMAS
from tallydock.sources.tables import Table

# Simulate large tables: a few rows are enough to mark a key as skewed, and broadcasting is disabled.
LARGE_TABLE_CONF = {
    MIN_TASK_ROWS: 2,
    MAX_BROADCAST_BYTES: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 12,
}


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / scale_factor)


def bag(df: DataFrame) -> Counter:
    """Collect ``df`` into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(input_dir) / f"{table_name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table_name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Check that ``df`` has the columns, types and rows of ``sql`` over the folder's tables."""
    with connect_duckdb(input_dir) as connection:
        expected = _normalize_arrow_table(pa.table(connection.sql(sql)))
    actual = _normalize_arrow_table(df.toArrow())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"{list(unexpected)[:3]} instead of {list(missing)[:3]}"


def list_partition_files(table: Table, partition: object) -> set[str]:
    """Return a partition's file paths, which change whenever it is rewritten."""
    paths = table.read_partitions([partition]).select("_metadata.file_path").collect()
    assert paths
    return {row[0] for row in paths}


@contextmanager
def unreadable(tables: Iterable[Table], partitions: Iterable[object]) -> Iterator[None]:
    """Temporarily corrupt the given partitions' files so that any job reading them fails."""
    scans = (
        table.read_partitions(partitions).select("_metadata.file_path")
        for table in tables
    )
    files = {
        Path(urlparse(row[0]).path)
        for scan in scans
        for row in scan.distinct().collect()
    }
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists(), f"{file} was replaced"
        file.write_bytes(content)


class Crash(Exception):
    """Simulated crash of the process running a job."""


@contextmanager
def crash_in(
    owner: object, name: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Patch a function to raise :class:`Crash` on the given call, before or after it executes."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Crash(name)

    with mock.patch.object(owner, name, inject_crash):
        yield


def _normalize_arrow_table(table: pa.Table) -> pa.Table:
    """Make all fields nullable and cast timestamps to timezone-naive UTC."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _rows(table: pa.Table) -> Counter:
    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_floating(column.type):
            return [
                None if value is None else float(f"{value:.12g}")
                for value in column.to_pylist()
            ]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns)))
