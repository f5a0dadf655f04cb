"""Tests for reading and writing token IDs as Arrow files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallydock.llm.queries import default_tokenizer, token_file_round_trip
from tallydock.llm.token_files import (
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tallydock.llm.tokens import TOKEN_ID
from tallydock.session import configured
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import data_dir

_MULTI_FILE_MULTI_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
}


def test_sample_documents_round_trip_in_order(spark):
    expected, start = {}, 0
    for doc_id, text in sorted(load_sample_texts().items()):
        ids = np.array(token_ids(text), TOKEN_ID)
        expected[doc_id] = start, len(ids), zlib.crc32(ids)
        start += len(ids)
    report_df = token_file_round_trip(spark, data_dir("sf0.01"))
    assert collect_by_id(report_df, "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.parametrize("length", [1, 7, 64])
def test_edge_cases_round_trip_at_any_sequence_length_with_zero_copy_reads(
    spark, tmp_path, length
):
    texts = [*EDGE_CASE_TEXTS, "! has the id of the end!", "very long " * 3000]
    rows = [
        (None, "no id"),
        (-1, "a tie"),
        (-1, "a tie"),
        (-1, "b tie"),
        *enumerate(texts),
    ]
    output_dir = str(tmp_path / "tokens")
    with configured(spark, _MULTI_FILE_MULTI_BATCH_CONF):
        docs_df = with_conflicting_columns(documents(spark, rows))
        write_token_files(
            docs_df, output_dir, default_tokenizer(), sequence_length=length
        )
    (tmp_path / "tokens" / "tokens-000000-lost.arrows").write_bytes(
        b"left by a lost task"
    )
    stored_rows = read_token_documents(spark, output_dir).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, TOKEN_ID).tolist())
        for row in stored_rows
    ]
    assert actual == [(doc_id, token_ids(text)) for doc_id, text in rows]

    sequences = TokenSequences(output_dir)
    baseline_bytes = pa.total_allocated_bytes()
    views = [sequences[index] for index in range(len(sequences))]
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert all(
        len(ids) == len(mask) == length and not ids.flags.owndata for ids, mask in views
    )
    unmasked_ids = np.concatenate([ids[mask.to_pylist()] for ids, mask in views])
    assert unmasked_ids.tolist() == [token for _, ids in actual for token in ids]


@pytest.mark.parametrize(("doc_id", "different_texts"), [(None, 600), (7, 1)])
def test_skewed_doc_id_is_distributed_across_files(
    spark, tmp_path, doc_id, different_texts
):
    text = F.format_string("text %03d", F.col("id") % different_texts)
    docs_df = (
        spark.range(600, numPartitions=6)
        .select(F.lit(doc_id), text)
        .toDF("doc_id", "text")
    )
    with configured(spark, _MULTI_FILE_MULTI_BATCH_CONF):
        write_token_files(docs_df, str(tmp_path), default_tokenizer())
    token_counts = [
        row.n_tokens for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ]
    assert len(token_counts) == 3 and max(token_counts) <= 0.6 * sum(token_counts)
    stored_rows = read_token_documents(spark, str(tmp_path)).orderBy("start").collect()
    texts = sorted(f"text {index % different_texts:03}" for index in range(600))
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, TOKEN_ID).tolist())
        for row in stored_rows
    ]
    assert actual == [(doc_id, token_ids(text)) for text in texts]


def test_empty_input_writes_no_sequences_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), default_tokenizer())
    assert read_token_documents(spark, str(tmp_path)).collect() == []
    assert len(TokenSequences(str(tmp_path))) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "x")]), str(tmp_path), default_tokenizer()
        )
