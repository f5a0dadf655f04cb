"""A document quality classifier built on word vectors learned by random indexing.

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of
its neighbours' index vectors over the whole corpus. Words are hashed into a fixed-size embedding
table, so the table does not grow with the corpus. A second, smaller table embeds word outlines
(subword features made of the first byte and last two bytes) to cover rare and unseen words.

Word vectors are pooled into document features. A two-layer network, trained on a bounded sample of
labelled documents, maps these features to a calibrated probability. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import group_sums
from tallydock.llm.hashing import mix64, hash_to_bucket
from tallydock.llm.network import Network, fit_network
from tallydock.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_slices,
    select_id_and_text,
    with_text_fields,
)
from tallydock.llm.words import NON_SPACE, Words, split_words

# Row counts and dimensionality of the two embedding tables (4.5 MB in total).
_WORD_ROWS, _OUTLINE_ROWS = 1 << 15, 1 << 12
_DIMENSIONS = 32

_INDEX_NONZEROS = 2
_WORD_BATCH_SIZE = 1 << 13
_NUM_FEATURES = 2 * (_DIMENSIONS + 2) + 1


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier network trained on them."""

    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from ``text`` alone.

        All rows are returned, and identical texts get the same score. Null is scored as empty text.
        An existing ``score`` column is replaced; other columns are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def compute_scores(texts: pa.Array) -> Columns:
            features = _pool_features(texts, broadcast_model.value.vectors)
            return [broadcast_model.value.network.probabilities(features).round(9)]

        return with_text_fields(docs, compute_scores, "score double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_size: int = 32,
) -> QualityModel:
    """Fit word vectors on all ``docs``, and the network on ``doc_id, quality`` in ``labels``.

    The network is trained and calibrated on at most ``max_examples`` labelled documents, sampled by
    id hash. Labels other than 0 and 1, conflicting labels and labels with no matching document are
    ignored, and duplicate rows count once. Unless both classes are present, every text gets the
    same score, which is 0.5 if there are no labels at all.
    """
    texts = select_id_and_text(docs)
    vectors = fit_word_vectors(texts)
    features, targets = _collect_training_examples(texts, labels, vectors, max_examples)
    return QualityModel(vectors, fit_network(features, targets, hidden_size))


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return the table of context vectors, centred on the corpus mean and L2-normalized."""
    sum_columns = [f"sum_{dimension}" for dimension in range(_DIMENSIONS)]
    ddl = ", ".join(f"{name} long" for name in ("row", "neighbours", *sum_columns))
    partial_sums = map_partitions(docs.select("text"), _sum_context_vectors, ddl)
    totals = partial_sums.groupBy("row").sum("neighbours", *sum_columns).toArrow()
    table = np.zeros((_WORD_ROWS + _OUTLINE_ROWS, 1 + _DIMENSIONS))
    table[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
    neighbour_counts = table[:, :1]
    contexts = table[:, 1:]
    contexts -= neighbour_counts * contexts.sum(axis=0) / max(1, neighbour_counts.sum())
    norms = np.linalg.norm(contexts, axis=1, keepdims=True)
    return (contexts / np.maximum(norms, 1e-9)).astype(np.float32)


def _embedding_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices of each word and of its outline."""
    content = np.frombuffer(words.content, np.uint8)
    outlines = content[words.starts].astype(np.uint32)
    for offset in (2, 1):
        outlines = (
            outlines << 8 | content[np.maximum(words.ends - offset, words.starts)]
        )
    outline_rows = _WORD_ROWS + hash_to_bucket(mix64(outlines), _OUTLINE_ROWS)
    return hash_to_bucket(words.hashes, _WORD_ROWS), outline_rows


def _has_previous_word(words: Words) -> np.ndarray:
    has_previous = np.ones(len(words.starts) + 1, bool)
    has_previous[words.bounds] = False
    return has_previous[:-1]


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum the context vectors of one partition, counting +1s and -1s separately per dimension."""
    row_width = 2 * _DIMENSIONS
    counts = np.zeros((_WORD_ROWS + _OUTLINE_ROWS) * row_width, np.int64)
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"], NON_SPACE)
        right = np.flatnonzero(_has_previous_word(words))
        left = right - 1
        hash_bytes = (
            words.hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        )
        nonzero_offsets = [
            hash_bytes[:, byte] % row_width for byte in range(_INDEX_NONZEROS)
        ]
        for rows in _embedding_indices(words):
            for word, neighbour in ((left, right), (right, left)):
                row_starts = rows[word] * row_width
                for offsets in nonzero_offsets:
                    np.add.at(counts, row_starts + offsets[neighbour], 1)
    counts = counts.reshape(-1, 2, _DIMENSIONS)
    neighbour_counts = counts.sum(axis=(1, 2)) // _INDEX_NONZEROS
    used_rows = np.flatnonzero(neighbour_counts)
    yield used_rows, neighbour_counts[used_rows], *(
        counts[used_rows, 0] - counts[used_rows, 1]
    ).T


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the embeddings of each text into a feature vector.

    The features are the log word count and, for both words and outlines, the mean vector, its norm
    and the mean cosine similarity of adjacent words.
    """
    words = split_words(texts, NON_SPACE)
    has_previous = _has_previous_word(words)
    sizes = np.maximum(words.counts, 1)
    features = [np.log(sizes)]
    for rows in _embedding_indices(words):
        sums = np.zeros((len(texts), _DIMENSIONS))
        similarity = np.zeros(len(rows), np.float32)
        rows = np.concatenate([[0], rows])
        for start in range(0, len(similarity), _WORD_BATCH_SIZE):
            # Each block also includes the preceding word, for the first similarity.
            block = vectors.take(rows[start : start + _WORD_BATCH_SIZE + 1], axis=0)
            bounds = np.clip(words.bounds - start, 0, len(block) - 1)
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                sums[i] += block[bounds[i] + 1 : bounds[i + 1] + 1].sum(0, np.float64)
            similarity[start : start + _WORD_BATCH_SIZE] = np.einsum(
                "ij,ij->i", block[1:], block[:-1]
            )
        means = sums / sizes[:, None]
        mean_similarity = (
            group_sums(similarity * has_previous, words.bounds, np.float64) / sizes
        )
        features += [means, np.linalg.norm(means, axis=1), mean_similarity]
    return np.column_stack(features)


def _collect_training_examples(
    texts: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for at most ``limit`` documents, in a deterministic order."""
    quality = F.col("quality").cast("double")
    consistent_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg(quality).alias("target"))
        .filter(F.col("target").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(limit)
    broadcast_vectors = texts.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            pooled = _pool_features(batch["text"], broadcast_vectors.value).astype(
                "<f4"
            )
            yield batch["doc_id"], batch["target"], [row.tobytes() for row in pooled]

    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    pooled = map_partitions(
        labelled, extract_features, "doc_id long, target double, features binary"
    )
    deduplicated = pooled.groupBy("doc_id", "target").agg(
        F.min("features").alias("features")
    )
    examples = (
        deduplicated.withColumn("order", F.xxhash64("doc_id"))
        .toArrow()
        .sort_by("order")
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), "<f4")
    return (
        features.reshape(-1, _NUM_FEATURES).astype(np.float64),
        examples["target"].to_numpy(),
    )
