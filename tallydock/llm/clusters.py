"""Shared near-deduplication helpers: skew joins, comparison tiling and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.tasks import Columns, map_partitions
from tallydock.operators.graphs import connected_components
from tallydock.skew import hot_keys, salted_join
from tallydock.sources.folders import Workspace

_EDGE_BATCH_SIZE = 1 << 20


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to a lookup table with one row per key, salting hot keys."""
    return salted_join(df, lookup_df, keys, how, hot_keys(df, keys))


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    is_lead: Column,
    block_fraction: Column,
    workspace: Workspace,
) -> DataFrame:
    """Partition each group of a materialized ``df`` into a ``tile_row`` by ``tile_column`` grid.

    Each lead row is paired with every row of its group in exactly one tile, where they are flagged
    ``leads`` and ``follows`` respectively. ``block_fraction`` is a row's size relative to a block,
    and a tile holds about one block per side. A small group thus fits in one tile without
    replication, while larger groups are split across tasks with bounded memory.
    """
    lead_blocks = F.greatest(F.lit(1), F.ceil(F.sum(F.when(is_lead, block_fraction))))
    grid_sizes_df = df.groupBy(*keys).agg(
        lead_blocks.alias("_high"), F.ceil(F.sum(block_fraction)).alias("_wide")
    )
    height, width = F.col("_high"), F.col("_wide")
    row_bucket = F.when(is_lead, F.pmod(F.xxhash64(id_col), height)).otherwise(-1)
    column_bucket = F.pmod(F.xxhash64(id_col), width)
    # Replicate each row down its grid column, and each lead row across its grid row as well.
    steps = F.sequence(
        F.lit(0).cast("long"), height - 1 + F.when(is_lead, width - 1).otherwise(0)
    )
    step = F.col("_step")
    is_vertical = step < height
    tile_cols = {
        "tile_row": F.when(is_vertical, step).otherwise(row_bucket),
        "tile_column": F.when(is_vertical, column_bucket).otherwise(
            (column_bucket + step - height + 1) % width
        ),
        "leads": ~is_vertical | (step == row_bucket),
        "follows": is_vertical,
    }
    replicated_df = skew_join(df, workspace.hold(grid_sizes_df), keys).withColumn(
        "_step", F.explode(steps)
    )
    return replicated_df.withColumns(tile_cols).drop("_high", "_wide", "_step")


def find_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Each task first contracts its edges into star graphs, which avoids most distributed iterations.
    """
    rebalanced_df = edges_df.toDF("one", "other").hint("rebalance", "one")
    return connected_components(
        map_partitions(rebalanced_df, _contract_edges, "node long, root long")
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` of an in-memory graph with their component's minimum."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_buffer: list[np.ndarray] = []
    for batch in batches:
        edge_buffer.append(
            np.column_stack([endpoints.to_numpy() for endpoints in batch.columns])
        )
        if sum(map(len, edge_buffer)) >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _to_star_edges(np.concatenate(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), node_indices[::2], node_indices[1::2])
    ]
    return nodes[roots != nodes], roots[roots != nodes]
