"""Substring deduplication using fixed-size word blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so any repeated window contains
a complete block of its first occurrence.

1. The blocks are indexed, then probed with a block-sized sliding window at every position. When a
   probe matches a block other than itself, both are hits.
2. Each hit is expanded left and right into every full window that contains it. Windows that
   duplicate an earlier one are merged into maximal repeats. Matching pairs are never enumerated, so
   cost stays linear in occurrences, even for a passage found in a third of the documents.
3. The repeats are removed from the texts.

The index is hash-partitioned across tasks and never broadcast. Probes are shuffled as packed
arrays, at about seven bytes each. Each text shard resolves its own repeats locally and emits each
key once, which avoids hot keys. Anchors use short fingerprints, since a false positive only adds
work. Windows are considered equal if they share a 64-bit hash and a second hash routes them to the
same task.

With very many tasks, a shard has only a few probes per task. It then packs them by task group, and
a relay task in each group repacks the probes from many shards. This does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    expand_ranges,
    is_run_start,
    run_bounds,
    build_struct_lists,
)
from tallydock.llm.hashing import GOLDEN_GAMMA, hash_windows, mix64, hash_to_bucket
from tallydock.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_slices,
    select_id_and_text,
    temp_column_name,
    with_text_fields,
)
from tallydock.llm.words import NON_SPACE, Words, split_words
from tallydock.session import get_shuffle_partitions
from tallydock.skew import Lookup
from tallydock.sources.folders import Workspace

_SHARD_BYTES = 4 << 20

# Approximate amount of text whose probes are compared in one task.
_TASK_BYTES = 8 << 20

# Above this task count, shuffling nearly empty packed rows costs more than an extra relay stage.
_MAX_DIRECT_TASKS = 1 << 14

_PARCEL = (
    "task int, size int, keys binary, doc_ids binary, counts binary, positions binary, "
    "onward binary"
)


def find_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``doc_id, repeats`` for the documents (``doc_id, text``) that repeat earlier text.

    Words are split on ASCII whitespace and compared without normalization. A word is repeated if it
    is among ``window`` consecutive words that also start earlier: in a document with a smaller id,
    or at an earlier position in the same document. ``repeats`` holds the maximal spans of such
    words, as ``start`` and exclusive ``end``.

    Rows with a null id are ignored. Rows with the same id are treated as copies of one document:
    none precedes another, and they share their repeats.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    texts = select_id_and_text(docs).dropna()
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / _TASK_BYTES)
    )
    block = (window + 1) // 2
    with Workspace(docs.sparkSession, "repeats") as workspace:
        hits = _shuffle_and_select(
            texts,
            partial(_generate_probes, block=block),
            partial(_select_hits, block=block),
            tasks,
        )
        hit_spans = workspace.hold(
            _build_merged_spans(hits, before=window - block, after=1)
        )
        candidates = (
            Lookup.of(hit_spans, ["doc_id"], workspace.spool()).attach(texts).dropna()
        )
        repeated = _shuffle_and_select(
            candidates,
            partial(_expand_hits_to_windows, window=window),
            _select_repeated_windows,
            tasks,
        )
        return workspace.keep(
            _build_merged_spans(repeated, before=0, after=window).toDF(
                "doc_id", "repeats"
            )
        )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping first occurrences.

    Adds ``repeats``, ``n_words`` (before removal) and ``n_removed``. Each span is removed with its
    trailing whitespace and all other bytes are preserved, so a text without repeats is unchanged.
    Null stays null, and a fully duplicated text becomes empty. All rows are returned. Existing
    columns with one of the added names are replaced; other columns are preserved.
    """
    join_key = temp_column_name()
    repeats = Lookup.of(
        find_repeats(docs, window).withColumnRenamed("doc_id", join_key), [join_key]
    )
    joined = repeats.attach(
        docs.drop("repeats").withColumn(join_key, F.col("doc_id").cast("long"))
    )
    joined = joined.drop(join_key).withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )
    ddl = "text string, n_words long, n_removed long"
    return with_text_fields(joined, _remove_spans, ddl, F.col("repeats"))


@dataclass(frozen=True)
class _Occurrences:
    """Word positions in documents, each with its n-gram key and an optional partitioning hash."""

    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray
    routes: np.ndarray | None = None

    def __getitem__(self, index: np.ndarray | slice) -> _Occurrences:
        routes = None if self.routes is None else self.routes[index]
        return _Occurrences(
            self.keys[index], self.doc_ids[index], self.positions[index], routes
        )

    def sharing_a_key(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all non-unique keys, grouped by key, and the group boundaries."""
        order = np.argsort(self.keys)
        is_first = is_run_start(self.keys[order])
        duplicate_indices = order[~(is_first & np.roll(is_first, -1))]
        return duplicate_indices, run_bounds(self.keys[duplicate_indices])


def _generate_probes(
    shard: pa.RecordBatch, block: int
) -> tuple[_Occurrences, _Occurrences]:
    """Return a shard's deduplicated sliding-window probes and the hits found locally."""
    words = split_words(shard["text"], NON_SPACE)
    counts = np.maximum(words.counts - block + 1, 0)
    starts = expand_ranges(words.bounds[:-1], counts)
    hashes = hash_windows(words.hashes, block)[starts]
    positions = (starts - np.repeat(words.bounds[:-1], counts)).astype(np.int32)
    occurrences = _Occurrences(
        hashes, np.repeat(shard["doc_id"].to_numpy(), counts), positions
    )
    duplicate_indices, bounds = occurrences.sharing_a_key()
    # Emit one occurrence per key in the shard, preferring a block-aligned one.
    priority = duplicate_indices + len(hashes) * (
        positions[duplicate_indices] % block != 0
    )
    should_emit = np.ones(len(hashes), bool)
    should_emit[duplicate_indices] = False
    should_emit[np.minimum.reduceat(priority, bounds[:-1]) % len(hashes)] = True
    fingerprints = _Occurrences(
        hashes.astype(np.uint32), occurrences.doc_ids, positions, routes=hashes
    )
    return fingerprints[should_emit], occurrences[duplicate_indices]


def _select_hits(probes: _Occurrences, block: int) -> np.ndarray:
    """Return the indices of the probes that match a block's key, and of the matched blocks."""
    duplicate_indices, bounds = probes.sharing_a_key()
    has_block = np.logical_or.reduceat(
        probes.positions[duplicate_indices] % block == 0, bounds[:-1]
    )
    return duplicate_indices[np.repeat(has_block, np.diff(bounds))]


def _expand_hits_to_windows(
    shard: pa.RecordBatch, window: int
) -> tuple[_Occurrences, _Occurrences]:
    """Expand a shard's hits to full windows, split into first occurrences and local repeats."""
    words = split_words(shard["text"], NON_SPACE)
    doc_indices, starts, ends = _flatten_spans(
        shard["spans"], words.counts - window + 1
    )
    positions = expand_ranges(starts, ends - starts)
    doc_indices = np.repeat(doc_indices, ends - starts)
    half = (window + 1) // 2
    half_hashes = hash_windows(words.hashes, half)
    offsets = words.bounds[doc_indices] + positions
    left = half_hashes[offsets]
    right = half_hashes[offsets + window - half]
    doc_ids = shard["doc_id"].to_numpy()[doc_indices]
    occurrences = _Occurrences(
        left * GOLDEN_GAMMA + right,
        doc_ids,
        positions.astype(np.int32),
        mix64(left) ^ right,
    )
    is_repeat = np.zeros(len(positions), bool)
    is_repeat[_select_repeated_windows(occurrences)] = True
    return occurrences[~is_repeat], occurrences[is_repeat]


def _select_repeated_windows(windows: _Occurrences) -> np.ndarray:
    """Return the indices of the windows that start after the first occurrence of their key."""
    duplicate_indices, bounds = windows.sharing_a_key()

    def min_per_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))

    doc_ids = windows.doc_ids[duplicate_indices]
    positions = windows.positions[duplicate_indices]
    in_later_doc = doc_ids > min_per_key(doc_ids)
    first_position = min_per_key(
        np.where(in_later_doc, np.iinfo(np.int32).max, positions)
    )
    return duplicate_indices[in_later_doc | (positions > first_position)]


def _shuffle_and_select(
    texts: DataFrame,
    generate_candidates: Callable[[pa.RecordBatch], tuple[_Occurrences, _Occurrences]],
    select_matches: Callable[[_Occurrences], np.ndarray],
    tasks: int,
) -> DataFrame:
    """Shuffle candidates by key, select the matches and repartition them by document.

    ``generate_candidates`` returns a shard's candidates for ``select_matches`` to evaluate, and the
    matches already resolved within the shard.
    """
    group = 1 if tasks <= _MAX_DIRECT_TASKS else math.isqrt(tasks)
    tasks += -tasks % group

    def pack_by_doc_id(matches: _Occurrences) -> Iterator[tuple]:
        matches = matches[np.argsort(matches.doc_ids)]
        return _pack_occurrences(
            matches,
            hash_to_bucket(mix64(matches.doc_ids), tasks),
            group,
            with_keys=False,
        )

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in iter_text_slices(batches, _SHARD_BYTES):
            candidates, resolved = generate_candidates(shard)
            task_ids = hash_to_bucket(candidates.routes, tasks)
            if packed_rows := [
                *_pack_occurrences(candidates, task_ids, group, with_keys=True),
                *pack_by_doc_id(resolved),
            ]:
                yield map(list, zip(*packed_rows))

    def resolve_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        candidate_rows = []
        for batch in batches:
            is_resolved = pc.equal(batch["keys"], b"")
            candidate_rows += batch.filter(pc.invert(is_resolved)).to_pylist()
            yield batch.filter(is_resolved).columns
        if candidate_rows:
            candidates = _unpack_occurrences(candidate_rows)
            if packed_rows := list(
                pack_by_doc_id(candidates[select_matches(candidates)])
            ):
                yield map(list, zip(*packed_rows))

    candidates_df = _route_to_tasks(
        map_partitions(texts, emit_candidates, _PARCEL), tasks, group
    )
    return _route_to_tasks(
        map_partitions(candidates_df, resolve_candidates, _PARCEL), tasks, group
    )


def _route_to_tasks(packed_df: DataFrame, tasks: int, group: int) -> DataFrame:
    """Shuffle each occurrence to its target task, through a relay stage if ``group`` exceeds 1."""

    def decode_task_ids(row: dict) -> np.ndarray:
        group_start = row["task"] - row["task"] % group
        return group_start + _decode_unsigned(row["onward"], row["size"]).astype(
            np.int64
        )

    def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        candidate_rows, resolved_rows = [], []
        for batch in batches:
            is_at_target = pc.equal(batch["onward"], b"")
            yield batch.filter(is_at_target).columns
            for row in batch.filter(pc.invert(is_at_target)).to_pylist():
                (candidate_rows if row["keys"] else resolved_rows).append(row)
        for rows in filter(None, (candidate_rows, resolved_rows)):
            task_ids = np.concatenate([decode_task_ids(row) for row in rows])
            yield map(
                list,
                zip(
                    *_pack_occurrences(
                        _unpack_occurrences(rows),
                        task_ids,
                        1,
                        with_keys=rows is candidate_rows,
                    )
                ),
            )

    if group > 1:
        packed_df = map_partitions(
            packed_df.repartitionById(tasks, "task"), relay, _PARCEL
        )
    return packed_df.repartitionById(tasks, "task")


def _pack_occurrences(
    occurrences: _Occurrences, tasks: np.ndarray, group: int, with_keys: bool
) -> Iterator[tuple]:
    """Pack one row per ``group`` tasks, run-length encoding document ids and downcasting integers.

    A row covering several tasks is sent to one of them, which relays each occurrence to the target
    recorded in ``onward``.
    """
    order = np.argsort(_downcast(tasks // group), kind="stable")
    occurrences = _Occurrences(
        occurrences.keys, occurrences.doc_ids, occurrences.positions
    )[order]
    tasks = tasks[order]
    bounds = run_bounds(tasks // group)
    # Choose the relay by document id and position, not by key, to avoid skew from duplicate texts.
    first = occurrences[bounds[:-1]]
    relay_offsets = hash_to_bucket(
        mix64(mix64(first.doc_ids) + first.positions.astype(np.uint64)), group
    )
    task_ids = tasks[bounds[:-1]] // group * group + relay_offsets
    for task_id, (start, end) in zip(task_ids.tolist(), pairwise(bounds.tolist())):
        chunk = occurrences[start:end]
        doc_bounds = run_bounds(chunk.doc_ids)
        yield (
            task_id,
            end - start,
            chunk.keys.tobytes() if with_keys else b"",
            chunk.doc_ids[doc_bounds[:-1]].tobytes(),
            _downcast(np.diff(doc_bounds)).tobytes(),
            _downcast(chunk.positions).tobytes(),
            _downcast(tasks[start:end] % group).tobytes() if group > 1 else b"",
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _decode_unsigned(content: bytes, count: int) -> np.ndarray:
    return np.frombuffer(content, f"u{len(content) // count}")


def _unpack_occurrences(packed_rows: list[dict]) -> _Occurrences:
    keys, doc_ids, positions = [], [], []
    for row in packed_rows:
        size = row["size"]
        run_doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        keys.append(_decode_unsigned(row["keys"] or bytes(size), size))
        doc_ids.append(
            np.repeat(run_doc_ids, _decode_unsigned(row["counts"], len(run_doc_ids)))
        )
        positions.append(_decode_unsigned(row["positions"], size).astype(np.int32))
    return _Occurrences(*map(np.concatenate, (keys, doc_ids, positions)))


def _build_merged_spans(packed_df: DataFrame, before: int, after: int) -> DataFrame:
    """Expand each position to a span, and merge overlapping or adjacent spans per document."""

    def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if not (packed_rows := [row for batch in batches for row in batch.to_pylist()]):
            return
        occurrences = _unpack_occurrences(packed_rows)
        doc_ids, doc_indices = np.unique(occurrences.doc_ids, return_inverse=True)
        # The high bits keep documents far apart, so any large gap between offsets starts a span.
        offsets = np.sort(doc_indices << 32 | occurrences.positions)
        is_start = np.append(True, np.diff(offsets) > before + after)
        doc_indices, first_positions = np.divmod(offsets[is_start], 1 << 32)
        starts = np.maximum(first_positions - before, 0)
        ends = offsets[np.roll(is_start, -1)] % (1 << 32) + after
        yield doc_ids, build_struct_lists(
            doc_indices, len(doc_ids), start=starts, end=ends
        )

    return map_partitions(
        packed_df, merge_spans, "doc_id long, spans array<struct<start long, end long>>"
    )


def _flatten_spans(spans: pa.Array, limits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Clip spans to their row's limit and return each non-empty span's row index, start and end."""
    row_indices = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    ends = np.minimum(ends, limits[row_indices])
    return row_indices[starts < ends], starts[starts < ends], ends[starts < ends]


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> Columns:
    words = split_words(texts, NON_SPACE)
    doc_indices, starts, ends = _flatten_spans(repeats, words.counts)
    words_removed = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    byte_starts, byte_ends = _spans_to_byte_ranges(words, doc_indices, starts, ends)
    retained_ranges = zip(
        [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.content)]
    )
    content = b"".join(words.content[start:end] for start, end in retained_ranges)
    bytes_removed = np.bincount(
        doc_indices + 1, byte_ends - byte_starts, len(texts) + 1
    ).astype(np.int64)
    offsets = pa.py_buffer(words.byte_bounds - np.cumsum(bytes_removed))
    deduplicated = pa.LargeStringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(content)
    )
    return pc.if_else(texts.is_valid(), deduplicated, None), words.counts, words_removed


def _spans_to_byte_ranges(
    words: Words, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word spans to byte ranges that end at the start of the next word.

    A span that includes a text's first or last word extends to that boundary of the text.
    """
    doc_starts = words.bounds[doc_indices]
    next_word_starts = words.starts.take(doc_starts + ends, mode="clip")
    return (
        np.where(
            starts == 0,
            words.byte_bounds[doc_indices],
            words.starts[doc_starts + starts],
        ),
        np.where(
            ends == words.counts[doc_indices],
            words.byte_bounds[doc_indices + 1],
            next_word_starts,
        ),
    )
