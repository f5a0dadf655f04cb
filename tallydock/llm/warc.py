"""Read and write web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.clusters import skew_join
from tallydock.llm.tasks import Columns, map_partitions, ship_library, iter_text_slices
from tallydock.llm.warc_source import COLUMN_TYPES, WarcSource
from tallydock.skew import Lookup
from tallydock.sources.folders import Workspace, materialize, qualify_path

_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The standard WARC profile for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_ID_HEADER = "WARC-Page-ID"
_DEFAULT_URI = "about:blank"
_RECORD_SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, "
    "refers_to string, headers map<string, string>, block binary"
)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(name for name in COLUMN_TYPES if name != "block"),
    where: Column | str | None = None,
    partition_bytes: int = 32 << 20,
) -> DataFrame:
    """Read records from a WARC file or a folder of WARC files, compressed or uncompressed.

    Select only the ``columns`` you need: blocks are decoded only for ``block``, ``http_status`` or
    ``payload``. Predicates on header columns in ``where`` are pushed down, skipping the blocks of
    non-matching records. The keys of ``headers`` are lowercase. A corrupt file fails the job.

    Downstream filters are evaluated by Spark. Spark 4.1 caches the filters last pushed to a Python
    data source and applies them to every other use of the DataFrame, so further pushdown is blocked.
    """
    _register_data_source(spark)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    reader = spark.read.format(WarcSource.name()).option(
        "partitionBytes", partition_bytes
    )
    records_df = reader.schema(schema).load(qualify_path(spark, path))
    # Always true, but Spark does not push filters past a non-deterministic predicate.
    pushdown_barrier = F.spark_partition_id() >= 0
    return (records_df if where is None else records_df.filter(where)).filter(
        pushdown_barrier
    )


def write_warc(
    records_df: DataFrame,
    folder: str,
    compression: str = "gzip",
    file_bytes: int = 128 << 20,
) -> None:
    """Append ``records_df`` to ``folder`` as WARC files, using the columns of :func:`read_warc`.

    Each record requires ``record_type``, ``record_id`` and ``date``. ``block`` holds its content.
    """
    _register_data_source(records_df.sparkSession)
    writer = records_df.write.format(WarcSource.name()).mode("append")
    writer = writer.options(compression=compression, fileBytes=file_bytes)
    writer.save(qualify_path(records_df.sparkSession, folder))


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row, encoding the HTML as UTF-8.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by shuffling their digests. The page
    with the highest id becomes the ``response``, and each duplicate becomes a ``revisit`` of it.

    A null ``html`` becomes an empty payload. A null or empty ``url`` becomes ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. A page with a null id is always a
    response. Duplicate rows each produce a record. Other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages_df.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    df = df.toDF("page_id", "url", "text")
    can_deduplicate = (F.length("text") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    # Archives record SHA-1, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    df = df.withColumn("content", F.when(can_deduplicate, F.unhex(F.sha2("text", 256))))
    canonical_page = F.max(F.struct("page_id", "url")).alias("response")
    groups_df = (
        df.dropna(subset="content")
        .groupBy("content")
        .agg(canonical_page, F.count("*").alias("n"))
    )
    with Workspace(pages_df.sparkSession, "archive") as workspace:
        duplicate_lookup = Lookup.of(
            groups_df.filter(F.col("n") > 1).drop("n"), ["content"], workspace.spool()
        )
        records_df = map_partitions(
            duplicate_lookup.attach(df).drop("content"),
            _build_page_records,
            _RECORD_SCHEMA,
        )
        constant_columns = {
            "date": F.lit(captured_at),
            "content_type": F.lit(_HTTP_RESPONSE_CONTENT_TYPE),
        }
        write_warc(records_df.withColumns(constant_columns), folder)


def restore_pages(spark: SparkSession, folder: str, *exprs: Column | str) -> DataFrame:
    """Return one row per archived page: ``page_id, url, record_type, refers_to`` and ``exprs``.

    ``exprs`` are expressions over the full ``payload`` and default to the payload itself. They are
    evaluated when a response is read and joined to its revisits, whose blocks are never decoded.
    ``refers_to`` is that response's page id. Both are null if the response is not in the folder.
    """
    page_columns = [
        F.try_element_at("headers", F.lit(_PAGE_ID_HEADER.lower()))
        .cast("long")
        .alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]

    def read_by_type(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["headers", "target_uri", "record_type", *extra_columns]
        return read_warc(spark, folder, columns, F.col("record_type") == record_type)

    responses_df = read_by_type("response", "record_id", "payload").select(
        *page_columns, "record_id", F.struct(*(exprs or ["payload"])).alias("values")
    )
    responses_df = materialize(responses_df, "responses")
    revisits_df = read_by_type("revisit", "refers_to").select(
        *page_columns, F.col("refers_to").alias("record_id")
    )
    revisits_df = materialize(revisits_df, "revisits")
    targets_df = responses_df.join(
        revisits_df.select("record_id").distinct(), "record_id"
    ).select("record_id", F.col("page_id").alias("refers_to"), "values")
    resolved_df = skew_join(
        revisits_df, targets_df.dropDuplicates(["record_id"]), ["record_id"], "left"
    )
    pages_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return pages_df.select("page_id", "url", "record_type", "refers_to", "values.*")


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _build_page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        yield map(
            list, zip(*(_build_page_record(**page) for page in batch.to_pylist()))
        )


def _build_page_record(
    page_id: int | None, url: str | None, text: bytes, response: dict | None
) -> tuple:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(text).digest()).decode()
    headers = {} if page_id is None else {_PAGE_ID_HEADER: str(page_id)}
    id_fields = (_record_id(page_id, url, digest), _to_target_uri(url), digest)
    http_header = _HTTP_HEADER_TEMPLATE % len(text)
    if response is None or response["page_id"] == page_id:
        return "response", *id_fields, None, headers, http_header + text
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _to_target_uri(response["url"]),
    }
    return (
        "revisit",
        *id_fields,
        _record_id(**response, digest=digest),
        headers,
        http_header,
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic id so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _to_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or _DEFAULT_URI
    )
