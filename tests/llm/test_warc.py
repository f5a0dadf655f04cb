"""Tests for WARC archives. All pages and records are synthetic; some are deliberately corrupt."""

import gzip
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.types import StructType

from tallydock.llm import warc_source
from tallydock.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from tallydock.llm.warc import archive_pages, read_warc, restore_pages
from tallydock.llm.warc_records import MalformedArchiveError, encode_record
from tallydock.llm.warc_source import FileRanges, WarcReader, WarcWriter
from tallydock.session import configured
from tallydock.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, bag

_PAGES_SCHEMA = "page_id long, url string, html string"
_NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def _make_encoded_records(compress, count=30):
    return [
        encode_record(
            {
                "WARC-Type": ("response", "request", "metadata")[n % 3],
                "WARC-Record-ID": str(n),
            }
            | ({"WARC-Target-URI": f"http://example.com/{n}"} if n % 2 else {}),
            b"WARC/1.1\r\n\r\n" * n + str(n).encode(),
            compress,
        )
        for n in range(count)
    ]


def _read_warc_rows(
    path, *filters, ddl="record_id string, payload binary", partition_bytes=1 << 20
):
    reader = WarcReader(str(path), StructType.fromDDL(ddl), partition_bytes)
    assert reader.pushFilters(list(filters)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_round_trip_matches_reference_sql(spark, tmp_path):
    samples = [row["html"] for row in load_sample_rows("pages")]
    html_pages = [
        *samples,
        *samples[:20] * 3,
        *EDGE_CASE_TEXTS * 2,
        *["é" * 500, "e" * 999] * 2,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    pages_df = create_literal_df(spark, rows, _PAGES_SCHEMA)
    actual = bag(
        warc_round_trip(
            spark, write_input_tables(tmp_path, pages=pages_df.repartition(3))
        )
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        assert actual == Counter(connection.sql(WARC_ROUND_TRIP_SQL).fetchall())


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "\r\n\r\nWARC/1.1\r\n" * 100
    long_html = "long " * 1_000_000
    rows = [(page_id, "u", duplicate_html) for page_id in range(40)] + [
        (39, "u", duplicate_html),
        (0, "u", duplicate_html),
    ]
    rows += [
        (None, None, duplicate_html),
        (50, "a b\r\nWARC-Type: x", None),
        (51, "", long_html),
    ]
    archive_dir = str(tmp_path / "with space")
    with configured(spark, LARGE_TABLE_CONF):
        archive_pages(
            with_conflicting_columns(create_literal_df(spark, rows, _PAGES_SCHEMA)),
            archive_dir,
            _NOON,
        )
        restored_rows = restore_pages(spark, archive_dir).collect()
    expected = [
        (page_id, "u", "revisit", 39, duplicate_html) for page_id in [0, *range(39)]
    ]
    expected += [(39, "u", "response", None, duplicate_html)] * 2 + [
        (None, "about:blank", "response", None, duplicate_html),
        (50, "a%20b%0D%0AWARC-Type:%20x", "response", None, ""),
        (51, "about:blank", "response", None, long_html),
    ]
    assert Counter(
        (*row[:4], row.payload.decode()) for row in restored_rows
    ) == Counter(expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, pages=create_literal_df(spark, [], _PAGES_SCHEMA)
    )
    assert warc_round_trip(spark, input_dir).collect() == []


def test_filters_are_pushed_down_and_do_not_leak_between_scans(spark, tmp_path, capsys):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(_make_encoded_records(compress=True)))
    (tmp_path / "_unfinished.warc.gz").write_bytes(b"left by a lost task")
    requests_df = read_warc(
        spark, str(tmp_path), ["record_type"], "record_type = 'request'"
    )
    requests_df.explain()
    assert (
        "= request" not in capsys.readouterr().out
    ), "Spark should have nothing left to filter"
    records_df = read_warc(spark, str(tmp_path))
    union_df = records_df.filter("record_id = '1'").union(
        records_df.filter("record_id = '2'")
    )
    assert sorted(row.record_id for row in union_df.collect()) == ["1", "2"]
    assert (records_df.count(), requests_df.count()) == (30, 10)


@pytest.mark.parametrize(
    "content",
    [
        b"".join(_make_encoded_records(compress=False)),
        b"".join(_make_encoded_records(compress=True)),
        b"".join(map(gzip.compress, _make_encoded_records(compress=False))),
        gzip.compress(b"".join(_make_encoded_records(compress=False))),
    ],
    ids=["plain", "skippable", "members", "whole"],
)
def test_reads_each_record_once_for_any_layout_and_partition_size(
    spark, tmp_path, content
):
    (tmp_path / "archive").write_bytes(content)
    expected = [(str(n), b"WARC/1.1\r\n\r\n" * n + str(n).encode()) for n in range(30)]
    assert (
        _read_warc_rows(tmp_path)
        == _read_warc_rows(tmp_path / "archive", partition_bytes=97)
        == expected
    )


@pytest.mark.parametrize("compress", [False, True])
def test_indexed_range_read_skips_earlier_records(
    spark, tmp_path, monkeypatch, compress
):
    monkeypatch.setattr(warc_source, "_INDEX_STEP", 1000)
    expected = [
        (str(n), nested_record)
        for n, nested_record in enumerate(_make_encoded_records(compress))
    ]
    common_fields = {"record_type": "resource", "date": _NOON}
    rows = [
        common_fields | {"record_id": record_id, "block": block}
        for record_id, block in expected
    ]
    writer = WarcWriter(str(tmp_path), 1 << 20, compress)
    writer.commit([writer.write(iter([pa.RecordBatch.from_pylist(rows)]))])
    assert (
        _read_warc_rows(tmp_path)
        == _read_warc_rows(tmp_path, partition_bytes=97)
        == expected
    )

    (archive,) = tmp_path.glob("part-*")
    content = archive.read_bytes()
    offsets = _read_warc_rows(archive, ddl="offset long")
    archive.write_bytes(bytes(1000) + content[1000:])
    reader = WarcReader(str(archive), StructType.fromDDL("offset long"), 1 << 20)
    (batch,) = reader.read(FileRanges([(str(archive), 2000, len(content))]))
    assert batch["offset"].to_pylist() == [
        offset for (offset,) in offsets if offset >= 2000
    ]


def test_compressed_records_are_valid_gzip():
    assert gzip.decompress(b"".join(_make_encoded_records(True))) == b"".join(
        _make_encoded_records(False)
    )


def test_predicates_treat_missing_header_as_null(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"".join(_make_encoded_records(compress=False, count=6))
    )

    def read_matching_ids(*filters):
        return "".join(row[0] for row in _read_warc_rows(tmp_path, *filters))

    assert read_matching_ids(source.IsNull(("target_uri",))) == "024"
    assert (
        read_matching_ids(source.Not(source.StringEndsWith(("target_uri",), "/3")))
        == "15"
    )
    assert (
        read_matching_ids(source.Not(source.In(("record_type",), ("request", None))))
        == ""
    )
    length_filter = source.LessThan(("content_length",), 20)
    assert (
        read_matching_ids(source.In(("record_type",), ("request",)), length_filter)
        == "1"
    )


def test_filtered_or_pruned_blocks_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, bytes(100_000), compress=True)
    )
    corrupt_record[-8] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + _make_encoded_records(compress=True)[0]
    )
    assert _read_warc_rows(tmp_path, source.EqualTo(("record_type",), "response")) == [
        ("0", b"0")
    ]
    assert _read_warc_rows(tmp_path, ddl="content_length long") == [(100_000,), (1,)]
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        _read_warc_rows(tmp_path)


@pytest.mark.parametrize("compress", [False, True])
def test_rejects_truncated_archive(spark, tmp_path, compress):
    (tmp_path / "archive").write_bytes(b"".join(_make_encoded_records(compress))[:-9])
    with pytest.raises(MalformedArchiveError):
        _read_warc_rows(tmp_path, ddl="record_id string")


def test_payload_excludes_http_headers_and_chunk_framing(spark, tmp_path):
    block = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n"
    block += b"2\r\nno\r\n1\r\n!\r\n0\r\n\r\n"
    headers = {"WARC-Type": "response", "WARC-Date": "2024-05-01T12:00:00Z"}
    record = encode_record(
        headers | {"Content-Type": "application/http"}, block, compress=False
    )
    (tmp_path / "a.warc").write_bytes(record)
    actual = _read_warc_rows(
        tmp_path, ddl="date timestamp, http_status int, payload binary"
    )
    assert actual == [(_NOON, 404, b"no!")]
