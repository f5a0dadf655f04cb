"""Persisted Bloom filters for checking foreign keys without scanning the parent table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallydock.operators.sketches import (
    find_absent_keys,
    bloom_block_count,
    build_bloom_blocks,
)
from tallydock.sources.tables import Table

_BLOCK_COUNT_PROPERTY = "tallydock.bloomBlocks"


def store_key_filter(parent: DataFrame, key: str, table: Table) -> None:
    """Overwrite ``table`` with a Bloom filter of the ``parent`` keys, about three bytes per key."""
    block_count = bloom_block_count(parent.count())
    table.replace(
        build_bloom_blocks(parent, key, block_count),
        {_BLOCK_COUNT_PROPERTY: str(block_count)},
    )


def probe_key_filter(df: DataFrame, key: str, table: Table) -> DataFrame:
    """Return the keys in ``df`` that are absent from the stored Bloom filter.

    Every returned key is an orphan, but false positives in the filter may hide a few others.
    """
    return find_absent_keys(
        df, key, table.read(), int(table.properties()[_BLOCK_COUNT_PROPERTY])
    )
