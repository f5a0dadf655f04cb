"""Spark Python data source for the ``warc`` format.

The reader plans partitions from file sizes and evaluates pushed-down predicates against record
headers first. A block is decoded only if its record matches and a selected column requires it.

The writer stores a sparse offset index in a hidden sidecar file for each large archive, so a task
can seek to its byte range. Without an index, the task scans past the preceding records.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.llm.files import resolve_filesystem
from tallydock.llm.warc_records import (
    MalformedArchiveError,
    Record,
    encode_record,
    parse_http_response,
    read_records,
)

# Columns that each map to a single WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "date": "timestamp",
    "content_length": "long",
    "headers": "map<string, string>",
    "file": "string",
    "offset": "long",
    "block": "binary",
    "http_status": "int",
    "payload": "binary",
}

_BLOCK_COLUMNS = {"block", "http_status", "payload"}
_PUSHABLE_COLUMNS = {*HEADER_COLUMNS, "content_length", "file", "offset"}
_MANDATORY_HEADERS = {"warc-type", "warc-record-id", "warc-date"}
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10

# Estimated cost of opening a file, in bytes. Keeps one task from getting thousands of small files.
_OPEN_COST = 1 << 20

# Minimum distance in bytes between indexed offsets.
_INDEX_STEP = 1 << 20

_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


class WarcSource(source.DataSource):
    """WARC data source. Options: ``partitionBytes`` (read); ``fileBytes``, ``compression`` (write)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        compression = self.options.get("compression", "gzip")
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead"
            )
        if compression not in ("gzip", "none"):
            raise ValueError(f"Compression is 'gzip' or 'none', not {compression!r}")
        file_bytes = int(self.options.get("fileBytes", 128 << 20))
        return WarcWriter(self.options["path"], file_bytes, compression == "gzip")


@dataclass
class FileRanges(source.InputPartition):
    """Input partition covering the records that start in each ``(path, start, end)`` byte range."""

    ranges: list[tuple[str, int, int]]


class WarcReader(source.DataSourceReader):
    """Reads one archive, or a folder recursively, skipping names that start with ``_`` or ``.``."""

    def __init__(self, uri: str, schema: StructType, partition_bytes: int) -> None:
        self._address = uri
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._predicates: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_pushable(predicate)
        ]
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[FileRanges]:
        """Split large files into byte ranges and pack small files into shared partitions."""
        max_bytes = self._partition_bytes
        partitions = [FileRanges([])]
        remaining_bytes = max_bytes
        for file in self._files():
            for start in range(0, file.size, max_bytes):
                size = min(max_bytes, file.size - start)
                if size > remaining_bytes:
                    partitions.append(FileRanges([]))
                    remaining_bytes = max_bytes
                partitions[-1].ranges.append((file.path, start, start + size))
                remaining_bytes -= size + _OPEN_COST
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*file_range) for file_range in partition.ranges
        ):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("block", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _files(self) -> list[FileInfo]:
        file_system, root = resolve_filesystem(self._address)
        if (root_info := file_system.get_file_info(root)).is_file:
            return [root_info]
        entries = file_system.get_file_info(FileSelector(root, recursive=True))
        files_by_path = {
            file.path.removeprefix(root.rstrip("/")): file
            for file in entries
            if file.is_file
        }
        return [
            files_by_path[path]
            for path in sorted(files_by_path)
            if "/_" not in path and "/." not in path
        ]

    def _rows(self, path: str, start: int, end: int) -> Iterator[dict]:
        file_system, _ = resolve_filesystem(self._address)
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        indexed_offset = _find_indexed_offset(file_system, path, start)
        try:
            with io.BufferedReader(file_system.open_input_file(path), 1 << 18) as file:
                for record in read_records(file, start, end, indexed_offset):
                    row = _header_fields(record, path)
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._predicates
                    ):
                        yield row | _block_fields(record) if needs_block else row
        except (MalformedArchiveError, EOFError, zlib.error) as error:
            raise MalformedArchiveError(f"{path}: {error}") from error


@dataclass
class WrittenFiles(source.WriterCommitMessage):
    """Commit message listing the names of the files written by one task."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes one record per row from ``block``, ``date``, the header columns and ``headers``.

    Files stay hidden until the job commits, so output from failed or retried tasks is never read.
    """

    def __init__(self, uri: str, file_bytes: int, compress: bool) -> None:
        self._address = uri
        self._file_bytes = file_bytes
        self._compress = compress

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        file_system, folder = resolve_filesystem(self._address)
        file_system.create_dir(folder)
        names = []
        records = map(self._encode, _iter_row_dicts(iterator))
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}.warc{'.gz' * self._compress}")
            staging_path, offsets = f"{folder}/_{names[-1]}", [0]
            with file_system.open_output_stream(
                staging_path, None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    if file.tell() >= offsets[-1] + _INDEX_STEP:
                        offsets.append(file.tell())
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
            if len(offsets) > 1:
                with file_system.open_output_stream(
                    _index_path(f"{folder}/{names[-1]}")
                ) as index_file:
                    index_file.write(
                        "".join(f"{offset}\n" for offset in offsets).encode()
                    )
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        file_system, folder = resolve_filesystem(self._address)
        file_system.create_dir(folder)
        for message in messages:
            for name in message.names:
                file_system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def _encode(self, row: Mapping[str, object]) -> bytes:
        column_headers = [
            (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
        ]
        if row.get("date"):
            column_headers.append(("WARC-Date", row["date"].isoformat() + "Z"))
        headers: dict[str, tuple[str, str]] = {}
        for name, value in chain(column_headers, row.get("headers") or ()):
            if value is not None and name.lower() != "content-length":
                headers.setdefault(name.lower(), (name, value))
        if missing := _MANDATORY_HEADERS - headers.keys():
            raise ValueError(f"A WARC record needs {sorted(missing)}")
        return encode_record(
            dict(headers.values()), row.get("block") or b"", self._compress
        )


def _index_path(archive_path: str) -> str:
    folder, _, name = archive_path.rpartition("/")
    return f"{folder}/.{name}.offsets"


def _find_indexed_offset(file_system: FileSystem, archive_path: str, start: int) -> int:
    """Return the last indexed record offset at or before ``start``, or 0 if there is none."""
    if not start or not file_system.get_file_info(_index_path(archive_path)).is_file:
        return 0
    with file_system.open_input_stream(_index_path(archive_path)) as index_file:
        offsets = map(int, index_file.read().split())
    return max((offset for offset in offsets if offset <= start), default=0)


def _iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converted in small chunks, with ``date`` as a naive UTC datetime."""
    for batch in batches:
        if (date_index := batch.schema.get_field_index("date")) >= 0:
            batch = batch.set_column(
                date_index, "date", batch["date"].cast(pa.timestamp("us"))
            )
        for start in range(0, batch.num_rows, 256):
            yield from batch[start : start + 256].to_pylist()


def _header_fields(record: Record, path: str) -> dict:
    headers = record.headers
    return {
        **{
            column: headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()
        },
        "date": _parse_timestamp(headers.get("warc-date", "")),
        "content_length": int(headers["content-length"]),
        "headers": headers,
        "file": path,
        "offset": record.offset,
    }


def _block_fields(record: Record) -> dict:
    block = record.read_block()
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    status, payload = parse_http_response(block) if is_http else (None, block)
    return {"block": block, "http_status": status, "payload": payload}


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def _is_pushable(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_pushable(predicate.child)
    is_supported = isinstance(
        predicate, (source.IsNull, source.IsNotNull, *_COMPARISONS)
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in _PUSHABLE_COLUMNS
    )


def _evaluate_predicate(
    predicate: source.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: comparing with null returns ``None``."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(predicate, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
