"""Near-duplicate detection using one-permutation MinHash and star-shaped candidate graphs.

1. Each shingle is hashed once, and the minimum hash in each bin forms the signature. Empty bins
   are filled by optimal densification (Shrivastava, 2017).
2. Identical shingle sets are deduplicated, and each remaining set gets one LSH bucket per band.
3. Each bucket yields a star of candidate edges from its minimum id to every other member, so the
   edge count is linear in the bucket size. Every edge is verified against the full shingle sets.
4. A star misses members that are similar to each other but not to its centre. If a bucket still
   spans several components, each member outside the largest is therefore used as a centre. These
   stars are verified in tiles of bounded size, which return merged components rather than pairs.

Bucket sizes are not capped, so a link is missed only if its documents share no bucket. With the
default bands, that probability is 2 in 100,000 at a similarity of 0.75, and 1 in 8 million at 0.8.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.arrays import sizes_to_bounds, expand_ranges, is_run_start
from tallydock.llm.clusters import find_components, skew_join, assign_tiles
from tallydock.llm.hashing import GOLDEN_GAMMA, hash_windows, mix64, hash_to_bucket
from tallydock.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_slices,
    select_id_and_text,
)
from tallydock.llm.words import NON_SPACE, split_words
from tallydock.skew import Lookup
from tallydock.sources.folders import Workspace

Number = TypeVar("Number", Column, np.ndarray)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is
    at least ``min_percent`` percent. A signature has ``bands`` times ``band_bins`` bins. Each side
    of a tile holds about ``tile_shingles`` shingles, which bounds task memory without affecting
    the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_bins: int = 5
    tile_shingles: int = 200_000

    def links(self, overlap: Number, size: Number, other_size: Number) -> Number:
        """Check whether two sets with ``overlap`` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Group documents (``doc_id, text``) into connected components of near duplicates.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    group) and ``kept`` (true for that id). Text is split on ASCII whitespace, with A-Z lowercased.
    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles or links.

    Rows with a null id are dropped. Rows with the same id are treated as one document, which is
    linked through any of their texts and gets the largest shingle count. Other columns are ignored.
    """
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    with Workspace(docs.sparkSession, "minhash") as workspace:
        sketches = workspace.hold(_sketch(texts, method))
        unique_sketches, duplicate_edges = _deduplicate_shingle_sets(
            sketches, workspace
        )
        members = _find_candidate_buckets(unique_sketches, workspace)
        sets = _build_candidate_shingle_sets(texts, members, method, workspace)
        star_roots = find_components(
            _verify_star_edges(members, sets, method, workspace)
        )
        extra_edges = _link_unresolved_members(
            _find_unresolved_members(members, star_roots, workspace),
            sets,
            method,
            workspace,
        )
        roots = find_components(
            star_roots.union(extra_edges).union(duplicate_edges)
        ).toDF("doc_id", "root")
        sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
        groups = sizes.join(roots, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
        return workspace.keep(groups)


def remove_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving the input columns.

    If several rows share a retained id, only the one with the highest hash is kept. All rows with
    a null id are kept.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    duplicate_ids = rows.groupBy("doc_id").count().filter(F.col("count") > 1)
    groups = find_near_duplicate_groups(docs, method).join(
        duplicate_ids, "doc_id", "left"
    )
    affected = groups.filter(~F.col("kept") | F.col("count").isNotNull()).select(
        "doc_id", "kept"
    )
    flagged = Lookup.of(affected, ["doc_id"]).attach(rows)
    deduplicated = flagged.filter(F.col("kept").isNull()).select("row")
    if not duplicate_ids.filter(F.col("doc_id").isNotNull()).isEmpty():
        by_hash = Window.partitionBy("doc_id").orderBy(
            F.xxhash64(F.to_json("row")).desc()
        )
        ranked = flagged.filter("kept").withColumn("rank", F.row_number().over(by_hash))
        deduplicated = deduplicated.union(
            ranked.filter(F.col("rank") == 1).select("row")
        )
    return deduplicated.select("row.*")


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
    words = split_words(texts, NON_SPACE, lower=True)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    padded_sizes = words.counts + padding
    counts = np.maximum(padded_sizes - width + 1, 0)
    shingles = hash_windows(hashes, width)[
        expand_ranges(sizes_to_bounds(padded_sizes)[:-1], counts)
    ]
    bounds = sizes_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = is_run_start(shingles)
    is_distinct[bounds[:-1][counts > 0]] = True
    positions = np.flatnonzero(is_distinct)
    return shingles[positions], np.searchsorted(positions, bounds)


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, bins: int
) -> np.ndarray:
    """Compute the densified one-permutation signature of each sorted set (all zeros if empty)."""
    doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bin_indices = hash_to_bucket(shingles, bins)
    min_positions = np.flatnonzero(is_run_start(doc_indices, bin_indices))
    filled_bins = bin_indices[min_positions]
    minima = np.zeros((len(bounds) - 1, bins), np.uint64)
    minima[doc_indices[min_positions], filled_bins] = shingles[min_positions]
    probes, probe_ranks = _probe_orders(bins)
    attempts = np.zeros(minima.shape, probe_ranks.dtype)
    for doc_index, (start, end) in enumerate(
        pairwise(np.searchsorted(min_positions, bounds).tolist())
    ):
        if 0 < end - start < bins:
            attempts[doc_index] = probe_ranks[filled_bins[start:end]].min(axis=0)
    return np.take_along_axis(minima, probes[np.arange(bins), attempts], axis=1)


@cache
def _probe_orders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's random probe sequence for finding a non-empty bin, starting with itself.

    ``probes[bin, attempt]`` is the probed bin, and ``probe_ranks[probed, bin]`` is the inverse.
    """
    keys = mix64(np.arange(bins * bins)).reshape(bins, bins)
    np.fill_diagonal(keys, 0)
    probes = np.argsort(keys, axis=1)
    return probes, np.ascontiguousarray(
        np.argsort(probes, axis=1).T, np.min_scalar_type(bins)
    )


def _sketch(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            shingles, bounds = shingle_hashes(batch["text"], method.shingle_words)
            signatures = compute_signatures(
                shingles, bounds, method.bands * method.band_bins
            )
            buckets = np.arange(method.bands, dtype=np.uint64)
            for values in np.split(signatures, method.band_bins, axis=1):
                buckets = mix64(buckets * GOLDEN_GAMMA + values)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(bounds.tolist())
            ]
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.view(np.int64).ravel(), method.bands
            )
            yield batch["doc_id"], np.diff(bounds), digests, bucket_lists

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_partitions(texts, sketch_partition, schema)


def _deduplicate_shingle_sets(
    sketches: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the minimum-id sketch of each distinct shingle set, and edges from its duplicates."""
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    by_digest = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("n"),
    )
    unique_sketches = workspace.hold(by_digest)
    duplicated = unique_sketches.filter(F.col("n") > 1).select(
        "digest", F.col("doc_id").alias("original")
    )
    duplicate_edges = skew_join(
        non_empty.select("digest", "doc_id"), duplicated, ["digest"]
    )
    return unique_sketches, duplicate_edges.select("doc_id", "original")


def _find_candidate_buckets(
    unique_sketches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members of each multi-member ``bucket``, with its ``size`` and ``centre``."""
    entries = unique_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("size")
    )
    candidate_buckets = workspace.hold(buckets.filter(F.col("size") > 1))
    return workspace.hold(skew_join(entries, candidate_buckets, ["bucket"]))


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, method: MinHash, workspace: Workspace
) -> DataFrame:
    """Build full shingle sets only for documents that share a bucket."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            shingles, bounds = shingle_hashes(batch["text"], method.shingle_words)
            yield batch["doc_id"], pa.LargeListArray.from_arrays(
                bounds, shingles.view(np.int64)
            )

    ids = members.select("doc_id", F.lit(True).alias("wanted")).distinct()
    candidates = (
        Lookup.of(ids, ["doc_id"], workspace.spool()).attach(texts).filter("wanted")
    )
    sets = map_partitions(
        candidates, shingle_partition, "doc_id long, shingles array<long>"
    )
    return workspace.hold(sets.distinct())


def _verify_star_edges(
    members: DataFrame, sets: DataFrame, method: MinHash, workspace: Workspace
) -> DataFrame:
    pairs = (
        members.filter(F.col("doc_id") != F.col("centre"))
        .select("doc_id", "centre")
        .distinct()
    )
    centres = sets.toDF("centre", "centre_shingles")
    edges = skew_join(workspace.hold(pairs), centres, ["centre"]).join(sets, "doc_id")
    intersection = F.array_intersect("shingles", "centre_shingles")
    sizes = (
        F.size(values).cast("long")
        for values in (intersection, "shingles", "centre_shingles")
    )
    return edges.filter(method.links(*sizes)).select("doc_id", "centre")


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of buckets that still span several components, keyed by the largest (``hub``).

    Buckets with the same hub mostly have the same members, so they are searched together. Buckets
    with two members are already resolved by their star edge.
    """
    labelled = members.filter(F.col("size") > 2).join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    labelled = workspace.hold(
        labelled.select(
            "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
        )
    )
    largest = F.min_by("component", F.struct(-F.col("count"), "component"))
    component_sizes = labelled.groupBy("bucket", "component").count()
    hubs = component_sizes.groupBy("bucket").agg(
        largest.alias("hub"), F.count("*").alias("parts")
    )
    hubs = workspace.hold(hubs.filter(F.col("parts") > 1))
    return (
        skew_join(labelled, hubs, ["bucket"])
        .select("hub", "doc_id", "component")
        .distinct()
    )


def _link_unresolved_members(
    unresolved: DataFrame, sets: DataFrame, method: MinHash, workspace: Workspace
) -> DataFrame:
    """Return edges between components linked by a near-duplicate pair of unresolved members."""
    candidates = _prune_unlinkable_members(
        workspace.hold(unresolved.join(sets, "doc_id")), method
    )
    is_outside_hub = F.col("component") != F.col("hub")
    tile_fraction = F.size("shingles") / method.tile_shingles
    tiles = assign_tiles(
        workspace.hold(candidates),
        ["hub"],
        "doc_id",
        is_outside_hub,
        tile_fraction,
        workspace,
    )

    def merge_components(members: pa.Table) -> pa.Table:
        return _merge_in_tile(members, method)

    by_tile = tiles.groupBy("hub", "tile_row", "tile_column")
    return by_tile.applyInArrow(merge_components, "node long, root long")


def _prune_unlinkable_members(members: DataFrame, method: MinHash) -> DataFrame:
    """Drop members with too many unshared shingles to meet the threshold with any other member.

    The filter is exact, and keeps the work linear when a bucket's members share only boilerplate.
    """
    entries = members.select("hub", "doc_id", F.explode("shingles").alias("shingle"))
    frequencies = entries.groupBy("hub", "shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unshared_counts = (
        frequencies.filter(F.col("holders") == 1).groupBy("hub", "doc_id").count()
    )
    # Sets with the same id are evaluated together, using the overlap required by the smallest.
    size = F.size("shingles").cast("long")
    doc_window = Window.partitionBy("hub", "doc_id")
    max_overlap = F.sum(size).over(doc_window) - F.zeroifnull("count")
    is_linkable = method.links(max_overlap, F.min(size).over(doc_window), max_overlap)
    flagged = members.join(unshared_counts, ["hub", "doc_id"], "left").withColumn(
        "able", is_linkable
    )
    return flagged.filter("able").select(*members.columns)


def _merge_in_tile(members: pa.Table, method: MinHash) -> pa.Table:
    """Compare each member flagged ``leads`` with the whole tile and merge matching components."""
    sets = members["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bounds = sizes_to_bounds(sizes)
    vocabulary, shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    initial_labels = members["component"].to_numpy()
    labels = initial_labels.copy()
    in_centre = np.zeros(len(vocabulary), np.int32)
    for centre in np.flatnonzero(members["leads"].to_numpy()):
        if (labels == labels[centre]).all():
            break
        centre_shingles = shingles[bounds[centre] : bounds[centre + 1]]
        in_centre[centre_shingles] = 1
        overlap = np.add.reduceat(
            in_centre[shingles], bounds[:-1], dtype=np.int32
        ).astype(np.int64)
        in_centre[centre_shingles] = 0
        linked_labels = np.unique(labels[method.links(overlap, sizes[centre], sizes)])
        labels[np.isin(labels, linked_labels)] = linked_labels[0]
    nodes, first_indices = np.unique(initial_labels, return_index=True)
    is_merged = labels[first_indices] != nodes
    return pa.table(
        {"node": nodes[is_merged], "root": labels[first_indices][is_merged]}
    )
