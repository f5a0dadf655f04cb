"""Near-duplicate embedding detection using an exact, pivot-partitioned range join.

On the unit sphere, a cosine similarity of at least ``c`` is equivalent to a distance of at most
``r = sqrt(2 - 2c)``. Each vector's home cell is the Voronoi cell of its nearest pivot. If two
matching vectors have different home cells, then by the triangle inequality one of them is at most
``r`` further from the other's pivot than from its own. More tightly, one lies within ``r / 2`` of
the hyperplane bisecting the pivots. Each vector is replicated to every cell that satisfies these
bounds, so cells can be joined independently.

Oversized cells are split into tiles to spread them across tasks. Each tile returns match counts and
a spanning forest rather than pairs, and identical vectors are compared only once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import run_bounds
from tallydock.llm.clusters import (
    find_components,
    skew_join,
    find_component_roots,
    assign_tiles,
)
from tallydock.llm.tasks import Columns, map_partitions
from tallydock.sources.folders import Workspace

# Cap the total number of values across all pivots to limit the broadcast to 32 MB.
_MAX_PIVOT_VALUES = 1 << 22

_DISTANCE_BATCH_SIZE = 1 << 20

# Floating-point tolerance: rounding may add a replica, but must never drop a required one.
_MARGIN = 1e-6

_Pivots = dict[tuple[int, int], np.ndarray]


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, cell_rows: int = 1024
) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least ``min_cosine``.

    Takes ``vec_id, embedding, label`` and returns one row per id: ``vec_id``, ``n_links`` (number
    of direct matches with other vectors), ``component_id`` (minimum id in the connected component)
    and ``kept`` (whether the row has that id). Similarities are computed in double precision.
    ``cell_rows`` is the target cell size and tile side length, and does not affect the result.

    A vector has no matches if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions never match. Rows with a null id are
    dropped, and the rest are deduplicated by id, preferring a valid row. Other columns are ignored.
    """
    deduplicated = _deduplicate_by_id(vectors)
    with Workspace(vectors.sparkSession, "vectors") as workspace:
        deduplicated = workspace.hold(deduplicated)
        points = workspace.hold(_collapse_identical_vectors(deduplicated))
        assigned = workspace.hold(
            _assign_cells(points, _sample_pivots(points, cell_rows), min_cosine)
        )
        matches = workspace.hold(
            _join_cells(assigned, min_cosine, cell_rows, workspace)
        )
        roots = find_components(matches.select("point", "root")).toDF("point", "root")
        link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
        point_stats = points.join(link_counts, "point", "left").join(
            roots, "point", "left"
        )
        point_stats = point_stats.select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "point").alias("root"),
        )
        ids = deduplicated.select("vec_id", "digest")
        joined = skew_join(ids, workspace.hold(point_stats), ["digest"], "left")
        component_id = F.coalesce("root", "vec_id")
        result = joined.select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return workspace.keep(result)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, digest, label, embedding`` per id; the last three are null if invalid."""
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", embedding) for seed in range(2))
    )
    content = F.when(is_valid, F.struct(digest.alias("digest"), "label", "embedding"))
    keyed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), content.alias("content")
    )
    deduplicated = (
        keyed.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("content").alias("content"))
    )
    return deduplicated.select("vec_id", "content.*")


def _collapse_identical_vectors(vectors: DataFrame) -> DataFrame:
    """Group identical vectors per label into a ``point`` (minimum id) with a ``copies`` count."""
    grouped = vectors.dropna(subset="digest").groupBy("digest", "label", "embedding")
    points = grouped.agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    return points.withColumns(
        {"space": F.xxhash64("label"), "width": F.size("embedding")}
    )


def _sample_pivots(points: DataFrame, cell_rows: int) -> _Pivots:
    """Sample a bounded set of pivots in proportion to label size. Small labels may get none."""
    num_points, max_dim = points.agg(F.count("*"), F.max("width")).first()
    max_pivots = min(num_points // cell_rows, _MAX_PIVOT_VALUES // (max_dim or 1))
    sample = points.sample(min(1.0, 2 * max_pivots / max(num_points, 1)), seed=0)
    pivot_table = (
        sample.orderBy("digest")
        .limit(max_pivots)
        .select("space", "width", "embedding")
        .toArrow()
    )
    pivots = defaultdict(list)
    for batch in pivot_table.to_batches():
        for space, rows in _split_by_vector_space(batch):
            pivots[space].append(_normalize_vectors(rows["embedding"]))
    return {space: np.concatenate(chunks) for space, chunks in pivots.items()}


def _assign_cells(points: DataFrame, pivots: _Pivots, min_cosine: float) -> DataFrame:
    """Add ``cells``: each point's home cell, followed by the cells it is replicated to."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    radius = math.sqrt(max(0, 2 - 2 * min_cosine)) + _MARGIN
    passthrough_cols = ["point", "copies", "label", "width", "embedding"]

    def assign_partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pivot_spaces = pa.array(
            [space for space, _ in broadcast_pivots.value], pa.int64()
        )
        for batch in batches:
            has_pivots = pc.is_in(batch["space"], pivot_spaces)
            single_cell_rows = batch.filter(pc.invert(has_pivots))
            yield *single_cell_rows.select(passthrough_cols).columns, [
                [0]
            ] * single_cell_rows.num_rows
            for space, rows in _split_by_vector_space(batch.filter(has_pivots)):
                space_pivots = broadcast_pivots.value.get(
                    space, np.zeros((1, space[1]))
                )
                chunk_size = max(1, _DISTANCE_BATCH_SIZE // max(space_pivots.shape))
                for start in range(0, rows.num_rows, chunk_size):
                    chunk = rows[start : start + chunk_size]
                    cells = find_cells(
                        _normalize_vectors(chunk["embedding"]), space_pivots, radius
                    )
                    yield *chunk.select(passthrough_cols).columns, cells

    ddl = f"{points.select(passthrough_cols).schema.toDDL()}, cells array<int>"
    return map_partitions(
        points.select("space", *passthrough_cols), assign_partition_cells, ddl
    )


def find_cells(unit_vectors: np.ndarray, pivots: np.ndarray, radius: float) -> pa.Array:
    """Return each unit vector's home cell, followed by the cells that need a replica of it."""
    sq_distances = np.maximum(2 - 2 * unit_vectors @ pivots.T, 0)
    home_cells = sq_distances.argmin(axis=1)
    min_sq_distances = sq_distances.min(axis=1)
    rows, cells = np.nonzero(
        np.sqrt(sq_distances) <= np.sqrt(min_sq_distances)[:, None] + radius
    )
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * (pivots[home_cells] @ pivots.T)[rows, cells], 0)
    )
    # Distance to the bisecting hyperplane = difference of squared distances / (2 * pivot distance).
    in_range = (
        sq_distances[rows, cells] - min_sq_distances[rows]
        <= radius * pivot_distances + _MARGIN
    )
    rows, cells = rows[in_range], cells[in_range]
    order = np.lexsort((cells != home_cells[rows], rows))
    return pa.LargeListArray.from_arrays(run_bounds(rows), cells[order])


def _join_cells(
    assigned: DataFrame, min_cosine: float, cell_rows: int, workspace: Workspace
) -> DataFrame:
    exploded = assigned.withColumn("cell", F.explode("cells"))
    cell_keys = ["label", "width", "cell"]
    is_home_cell = F.col("cell") == F.col("cells")[0]
    tiles = assign_tiles(
        exploded, cell_keys, "point", is_home_cell, F.lit(1 / cell_rows), workspace
    )
    # Within a tile, a replica only needs its home cell, so prune the rest.
    pruned_cells = F.when(is_home_cell, F.col("cells")).otherwise(
        F.slice("cells", 1, 1)
    )
    tiles = tiles.withColumn("cells", pruned_cells)

    def join(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    by_tile = tiles.groupBy(*cell_keys, "tile_row", "tile_column")
    return by_tile.applyInArrow(join, "point long, links long, root long")


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Match ``leads`` rows (home points) against ``follows`` rows (home points and replicas)."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("leads", "follows")
    )
    vectors = _rescale_vectors(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    src, dst = np.nonzero(similarities >= min_cosine)
    src, dst = left[src], right[dst]
    is_canonical = _is_canonical_pair(tile, src, dst)
    src, dst = src[is_canonical], dst[is_canonical]
    point_ids = tile["point"].to_numpy()
    copies = tile["copies"].to_numpy()
    num_points = len(point_ids)
    link_counts = np.bincount(src, copies[dst], num_points) + np.bincount(
        dst, copies[src], num_points
    )
    roots = point_ids[find_component_roots(num_points, src, dst)]
    result = pa.table(
        {"point": point_ids, "links": link_counts.astype(np.int64), "root": roots}
    )
    return result.filter(link_counts > 0)


def _is_canonical_pair(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a mask that selects one occurrence of each pair, to avoid double counting.

    Points with the same home cell are paired in both orders. Points replicated to each other's home
    cells are paired in both cells.
    """
    cell = tile["cell"][0].as_py()
    point_ids = tile["point"].to_numpy()
    cells = tile["cells"].combine_chunks()
    dst_homes = pc.list_element(cells, 0).to_numpy()[dst]
    row_cell_keys = (
        pc.list_parent_indices(cells).to_numpy() << 32 | cells.flatten().to_numpy()
    )
    is_duplicate = dst_homes < cell
    is_duplicate[is_duplicate] = np.isin(
        src[is_duplicate] << 32 | dst_homes[is_duplicate], row_cell_keys
    )
    return np.where(dst_homes == cell, point_ids[src] < point_ids[dst], ~is_duplicate)


def _split_by_vector_space(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    batch = batch.sort_by([("space", "ascending"), ("width", "ascending")])
    spaces = batch["space"].to_numpy()
    dims = batch["width"].to_numpy()
    for start, end in pairwise(run_bounds(spaces, dims).tolist()):
        yield (int(spaces[start]), int(dims[start])), batch[start:end]


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Cast vectors to float64 and scale each exactly by a power of two so squares cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _rescale_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
