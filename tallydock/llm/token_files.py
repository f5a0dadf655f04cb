"""Tokenized datasets stored as Arrow stream files of fixed-length, memory-mappable sequences.

Documents are concatenated in id order, each followed by an EOS token, and packed into sequences.
Each task writes one id range as one shard, in the Arrow IPC stream format, with these columns:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false only for padding at the end of a shard;
- ``documents``: the ``doc_id`` and ``offset`` of each document that starts in the sequence.

The Parquet table ``manifest`` lists the shards in order. Spark commits it last, from successful
tasks only, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    find_group_indices,
    build_struct_lists,
)
from tallydock.llm.files import resolve_filesystem
from tallydock.llm.tasks import Columns, map_partitions, select_id_and_text
from tallydock.llm.tokens import TOKEN_ID, broadcast_tokenizer, get_cached_encoder
from tallydock.session import get_shuffle_partitions
from tallydock.sources.folders import qualify_path

_MANIFEST_SCHEMA = "shard int, file string, n_sequences long, n_tokens long"

# Range partitioning samples the sort keys, so limit the text in each key to a short prefix.
_SORT_PREFIX_LENGTH = 32

# Document ids, concatenated token ids, and the token bounds of each document.
_DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    sequence_length: int = 2048,
    eos_id: int = 0,
) -> None:
    """Tokenize ``doc_id, text`` rows into ``folder``, which must not already contain token files.

    A null or empty text is stored as a single EOS token. Null ids sort first. Rows with duplicate
    ids are all kept, ordered by text prefix and then by text hash. Other columns are ignored, and
    an empty DataFrame produces an empty manifest. At most one file is written per shuffle
    partition.
    """
    spark = docs_df.sparkSession
    folder, tokenizer = qualify_path(spark, folder), broadcast_tokenizer(
        spark, tokenizer_file
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = get_cached_encoder(tokenizer.value)
        token_dtype = (
            np.uint16 if max(encoder.largest_id, eos_id) < 1 << 16 else np.uint32
        )
        sequences = _iter_sequence_batches(
            encoder.documents(batches, eos_id), sequence_length, token_dtype
        )
        if (first_batch := next(sequences, None)) is not None:
            manifest_row = _write_shard(
                folder, first_batch.schema, chain([first_batch], sequences)
            )
            yield ([value] for value in manifest_row)

    sorted_df = _range_partition(select_id_and_text(docs_df))
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` includes the EOS token and is encoded as little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["end"] - shard["n_tokens"]
            with _open(f"{folder}/{shard['file']}") as file:
                for doc_ids, token_ids, bounds in _reassemble_documents(
                    pa.ipc.open_stream(file)
                ):
                    token_bytes = to_binary_array(
                        token_ids.astype(TOKEN_ID), bounds * TOKEN_ID.itemsize
                    )
                    yield doc_ids, start + bounds[:-1], token_bytes
                    start += bounds[-1]
            if start != shard["end"]:
                raise ValueError(f"{shard['file']} is not as long as the manifest says")

    # The manifest has only one row per file, so an unpartitioned window is cheap.
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards_df = manifest_df.withColumn(
        "end", F.sum("n_tokens").over(Window.orderBy("shard"))
    )
    partitioned_df = shards_df.repartitionById(get_shuffle_partitions(spark), "shard")
    return map_partitions(
        partitioned_df, read_partition, "doc_id long, start long, token_ids binary"
    )


class TokenSequences:
    """Random-access training dataset over the sequences in a folder. Does not require Spark."""

    def __init__(self, folder: str, max_open_files: int = 64) -> None:
        file_system, path = resolve_filesystem(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=file_system).sort_by("shard")
        self._files = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._bounds = sizes_to_bounds(manifest["n_sequences"].to_numpy())
        self._table = lru_cache(max_open_files)(self._load)

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the input ids and attention mask. Both are memory-mapped views for local files."""
        index = range(len(self))[index]
        shard = int(find_group_indices(self._bounds, index))
        table = self._table(shard)
        row = int(index - self._bounds[shard])
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )

    def _load(self, shard: int) -> pa.Table:
        with _open(self._files[shard]) as file:
            return pa.ipc.open_stream(file).read_all()


def _range_partition(df: DataFrame) -> DataFrame:
    """Sort globally, splitting skewed ids by text and duplicate rows by source partition."""
    sort_keys = "doc_id", F.left("text", F.lit(_SORT_PREFIX_LENGTH)), F.xxhash64("text")
    partitioned_df = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    return partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)


def _write_shard(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> tuple:
    """Write one shard under a unique file name and return its manifest row."""
    shard = TaskContext.get().partitionId()
    n_sequences = 0
    n_tokens = 0
    name = f"tokens-{shard:06}-{uuid.uuid4().hex}.arrows"
    file_system, path = resolve_filesystem(f"{folder}/{name}")
    with file_system.open_output_stream(path) as file, pa.ipc.new_stream(
        file, schema
    ) as stream:
        for batch in batches:
            stream.write_batch(batch)
            n_sequences += batch.num_rows
            n_tokens += batch["attention_mask"].values.true_count
    return shard, name, n_sequences, n_tokens


def _iter_sequence_batches(
    doc_batches: Iterator[_DocumentBatch], seq_len: int, token_dtype: type
) -> Iterator[pa.RecordBatch]:
    """Pack documents into sequences, carrying remainders across batches and padding only the last."""
    token_ids = np.zeros(0, token_dtype)
    doc_ids = pa.array([], pa.int64())
    starts = np.zeros(0, np.int64)
    for batch_doc_ids, batch_token_ids, bounds in doc_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        starts = np.concatenate([starts, len(token_ids) + bounds[:-1]])
        token_ids = np.concatenate([token_ids, batch_token_ids.astype(token_dtype)])
        if n_packed := len(token_ids) - len(token_ids) % seq_len:
            n_docs = np.searchsorted(starts, n_packed)
            yield _build_sequence_batch(
                token_ids[:n_packed], doc_ids[:n_docs], starts[:n_docs], seq_len
            )
            token_ids = token_ids[n_packed:]
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - n_packed
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, starts, seq_len)


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padding = (0, -len(token_ids) % seq_len)
    padded_ids = np.pad(token_ids, padding)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    rows, offsets = np.divmod(starts, seq_len)
    documents = build_struct_lists(
        rows, len(padded_ids) // seq_len, doc_id=doc_ids, offset=offsets
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "documents": documents,
        }
    )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_DocumentBatch]:
    """Unpack sequences, buffering each batch's last document since it may continue in the next."""
    pending_doc_id = pa.array([], pa.int64())
    token_buffer = []
    for batch in batches:
        n_buffered = sum(map(len, token_buffer))
        token_ids = batch["input_ids"].values.to_numpy()
        token_buffer.append(token_ids[: batch["attention_mask"].values.true_count])
        doc_ids, offsets = batch["documents"].flatten().flatten()
        if len(doc_ids):
            rows = pc.list_parent_indices(batch["documents"]).to_numpy()
            starts = (
                n_buffered
                + rows * batch["input_ids"].type.list_size
                + offsets.to_numpy()
            )
            token_ids = np.concatenate(token_buffer)
            doc_ids = pa.concat_arrays([pending_doc_id, doc_ids])
            yield doc_ids[:-1], token_ids[: starts[-1]], np.append(0, starts)[
                -len(doc_ids) :
            ]
            pending_doc_id = doc_ids[-1:]
            token_buffer = [token_ids[starts[-1] :]]
    if token_buffer:
        token_ids = np.concatenate(token_buffer)
        yield pending_doc_id, token_ids, np.array([0, len(token_ids)])
