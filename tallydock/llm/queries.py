"""Predefined corpus jobs, each a function of ``(spark, data_dir)`` over whole tables.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet.
Each job runs one operator with default settings and returns digests instead of texts and ids. Where
SQL can express the result, or its leading columns, an equivalent DuckDB query follows the function.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.decontamination import find_contamination
from tallydock.llm.embeddings import find_near_duplicate_vectors
from tallydock.llm.language import fit_language_model
from tallydock.llm.license_templates import FAMILY_MENTIONS
from tallydock.llm.licenses import scan_licenses
from tallydock.llm.minhash import find_near_duplicate_groups
from tallydock.llm.packing import tokenize_into_pieces, pack_pieces
from tallydock.llm.quality import fit_quality_model
from tallydock.llm.substrings import remove_repeats
from tallydock.llm.token_files import read_token_documents, write_token_files
from tallydock.llm.tokens import TOKEN_ID
from tallydock.llm.warc import archive_pages, restore_pages
from tallydock.sources.folders import create_scratch_folder

MIN_QUALITY = 0.7


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer(folder: str | None = None) -> str:
    """Return the path of the byte-level tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Flag the 25% of documents whose labels are held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses named in each document and the positions of license family mentions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    family_labels = [template.label for template in FAMILY_MENTIONS]
    family_matches = F.filter(
        "licenses", lambda match: match["label"].isin(family_labels)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


LICENSE_MENTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split
), places AS (
    SELECT doc_id, start, CASE
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER w = 'public'
            AND lead(word, 2) OVER w = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER w = 'rights'
            AND lead(word, 2) OVER w = 'reserved' THEN 'reserved'
    END AS label
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY start)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labels of the training split and score every document."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored = fit_quality_model(docs, labels.filter(~held_out())).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their shingles, and keep the first of each group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim overlap with the benchmark and the items it matches."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids = F.array_compact("matches.item_id")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with high cosine similarity, and keep the first of each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and summarize them."""
    folder = create_scratch_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    size = F.length("payload").cast("long").alias("payload_bytes")
    pages = restore_pages(
        spark, folder, size, F.sha1("payload").alias("payload_digest")
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id < latest THEN latest END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 2048-token sequences, aiming for the fewest sequences."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, and summarize the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_language_model(docs.filter(~held_out())).identify(docs)
    return scored.select(
        "doc_id", held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow token files, then read back and summarize each document."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, default_tokenizer()
    )
    return read_token_documents(spark, folder).select(
        "doc_id",
        "start",
        (F.length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
