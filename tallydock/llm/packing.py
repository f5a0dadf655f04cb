"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

Spark computes a histogram of piece lengths, whose size is independent of the corpus size. A global
packing plan is built from it (:mod:`tallydock.llm.packing_plan`). Spark then numbers the pieces of
each length, in strata of bounded size, and joins them to their planned slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import to_binary_array, expand_ranges
from tallydock.llm.packing_plan import BinPattern, plan_bins
from tallydock.llm.tasks import Columns, map_partitions, select_id_and_text
from tallydock.llm.tokens import TOKEN_ID, broadcast_tokenizer, get_cached_encoder
from tallydock.session import get_shuffle_partitions
from tallydock.sources.folders import materialize
from tallydock.sources.literals import create_literal_df

# Maximum number of strata beyond one per length. This bounds the size of the broadcast offsets.
_MAX_STRATA = 1 << 17
_STRATA_PER_TASK = 8

_SLOT_SCHEMA = "length long, first long, stop long, per_sequence long, sequence long, position long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row (``doc_id, text``), append ``end_id``, and split it if it is too long.

    Returns ``doc_id, piece, start, length, token_ids``, with token ids encoded as little-endian
    unsigned 32-bit integers. Every piece after a document's first has ``capacity`` tokens. Null or
    empty text yields one piece containing only ``end_id``. Rows with duplicate or null ids are
    processed normally, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, ids, bounds in get_cached_encoder(tokenizer.value).documents(
            batches, end_id
        ):
            sizes = np.diff(bounds)
            piece_counts = -(-sizes // capacity)
            doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                sizes[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            token_ids = to_binary_array(
                ids, np.append(0, bounds[doc_indices] + ends) * TOKEN_ID.itemsize
            )
            yield doc_ids.take(
                doc_indices
            ), piece_indices, starts, ends - starts, token_ids

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_partitions(select_id_and_text(docs), split_documents, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece (``doc_id, piece, length``) a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Pieces of
    equal length are interchangeable and are assigned to slots by a hash of their ids. Duplicate
    rows get separate slots. Other columns are preserved unless their names collide with a result
    column. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    rows = materialized.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    counts = _length_histogram(rows, capacity)
    slots = create_literal_df(
        spark, list(_iter_slots(plan_bins(counts), capacity)), _SLOT_SCHEMA
    )
    number = F.col("number")
    first = F.col("first")
    per_sequence = F.col("per_sequence")
    joined = _number_within_length(rows, counts).join(F.broadcast(slots), "length")
    return joined.filter((number >= first) & (number < F.col("stop"))).select(
        "row.*",
        F.expr("sequence + (number - first) div per_sequence").alias("sequence_id"),
        (F.col("position") + (number - first) % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into unpadded ``sequence_id, doc_ids, lengths, token_ids`` rows."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def _length_histogram(rows: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces do not have from 1 to {capacity} tokens")
    return counts


def _iter_slots(patterns: list[BinPattern], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the slot assignment for each length and range of piece numbers."""
    assigned, sequence_id = [0] * (capacity + 1), 0
    for pattern in patterns:
        position = 0
        for length, copies in pattern.content:
            first, assigned[length] = (
                assigned[length],
                assigned[length] + copies * pattern.count,
            )
            yield length, first, assigned[length], copies, sequence_id, position
            position += length * copies
        sequence_id += pattern.count


def _number_within_length(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``number`` within each length, salting frequent lengths to avoid skew."""
    spark = rows.sparkSession
    target_strata = min(_MAX_STRATA, _STRATA_PER_TASK * get_shuffle_partitions(spark))
    strata_counts = 1 + counts * target_strata // max(1, counts.sum())
    strata_lookup = create_literal_df(
        spark, list(enumerate(strata_counts.tolist())), "length long, ways long"
    )
    stratum = F.pmod(F.xxhash64("doc_id", "piece"), F.col("ways"))
    salted = rows.join(F.broadcast(strata_lookup), "length").withColumn(
        "stratum", stratum
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stratum")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "stratum").count().withColumn("base", preceding_count)
    )
    stratum_window = Window.partitionBy("length", "stratum").orderBy("doc_id", "piece")
    ranked = salted.withColumn("rank", F.row_number().over(stratum_window))
    with_offsets = ranked.join(F.broadcast(offsets), ["length", "stratum"])
    return with_offsets.withColumn("number", F.col("base") + F.col("rank") - 1)
