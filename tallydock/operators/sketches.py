"""Low-cost preliminary checks on a load, using compact sketches and Bloom filters."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallydock.functions.columns import to_column, columns
from tallydock.skew import hot_keys, with_salt
from tallydock.sources.literals import create_literal_df

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8% in about 8 KB.
_DISTINCT_PRECISION = 14

# A frequent-items sketch tracking m values has a count error of at most this factor * rows / m.
_FREQUENCY_ERROR_FACTOR = 3.5

# Sketches are first merged in groups of this many tasks, so no single task receives them all.
_TASKS_PER_MERGE_GROUP = 1_024

# A KLL sketch of this size is exact up to this many values. Beyond that, its rank error is below
# 0.15% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2_048

# A Bloom filter block has eight 64-bit words and a key sets one bit in each. With 24 keys per
# block, or 21 bits per key, the false positive rate is about 1 in 5,000.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 24


def build_key_sketches(
    df: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Build an HLL ``sketch`` and a non-null count (``key_rows``) per ``key_column`` and batch."""
    summaries = (
        F.struct(
            F.lit(key).alias("key_column"),
            F.count(to_column(key)).alias("key_rows"),
            F.hll_sketch_agg(_hash_key(df, key), _DISTINCT_PRECISION).alias("sketch"),
        )
        for key in keys
    )
    return (
        _with_merge_group(df)
        .groupBy(to_column(batch_column), "_merger")
        .agg(F.array(*summaries).alias("_summaries"))
        .select(to_column(batch_column), F.inline("_summaries"))
        .groupBy(to_column(batch_column), "key_column")
        .agg(*_merge_key_sketches())
    )


def estimate_distinct_keys(
    sketches: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Estimate distinct key counts per batch and for the table from :func:`build_key_sketches`."""
    # Seed rows give every key a table-level row even when there are no batches.
    seed_df = create_literal_df(
        sketches.sparkSession,
        [(key, 0) for key in keys],
        "key_column string, key_rows bigint",
    )
    combined_df = sketches.unionByName(seed_df, allowMissingColumns=True)
    table_sketches = combined_df.groupBy("key_column").agg(*_merge_key_sketches())
    estimate = F.least(F.hll_sketch_estimate("sketch"), "key_rows").alias(
        "distinct_estimate"
    )
    return (
        sketches.withColumn("grain", F.lit("batch"))
        .unionByName(
            table_sketches.withColumn("grain", F.lit("table")), allowMissingColumns=True
        )
        .select("key_column", "grain", to_column(batch_column), "key_rows", estimate)
    )


def estimate_frequent_values(
    df: DataFrame, keys: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find values in at least ``share`` of a column's non-null rows, using bounded-size sketches.

    ``rows_estimate`` is off by at most ``error`` as a fraction of those rows, so only values whose
    true share is within ``error`` of ``share`` can be misclassified.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and less than share")
    top_k = math.ceil(1 / (share - error))
    max_tracked = max(top_k, math.ceil(_FREQUENCY_ERROR_FACTOR / error))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))

    def estimate_for_column(key: str) -> DataFrame:
        return (
            _with_merge_group(
                df.select(to_column(key).alias("value")).filter(
                    F.col("value").isNotNull()
                )
            )
            .groupBy("_merger")
            .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
            .groupBy(F.lit(key).alias("key_column"))
            .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
            .select("key_column", "rows", F.inline(top_items))
            .filter(F.col("count") >= F.col("rows") * share)
            .select("key_column", "item", "count")
            .toDF("key_column", "key_value", "rows_estimate")
        )

    return reduce(DataFrame.union, map(estimate_for_column, keys))


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], measure: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null count ``n`` and approximate quantiles of an integer measure per key."""
    non_null_df = df.filter(to_column(measure).isNotNull()).select(
        *columns([*keys, measure])
    )
    sketch = F.kll_sketch_agg_bigint(to_column(measure), _QUANTILE_SKETCH_SIZE).alias(
        "_sketch"
    )
    hot_keys_df = hot_keys(non_null_df, keys)
    if hot_keys_df is None:
        sketches = non_null_df.groupBy(*columns(keys)).agg(sketch)
    else:
        partial_sketches = (
            with_salt(non_null_df, keys, hot_keys_df)
            .groupBy(*columns(keys), "_salt")
            .agg(sketch)
        )
        merged_sketch = F.kll_merge_agg_bigint("_sketch", _QUANTILE_SKETCH_SIZE).alias(
            "_sketch"
        )
        sketches = partial_sketches.groupBy(*columns(keys)).agg(merged_sketch)
    estimates = (
        F.kll_sketch_get_quantile_bigint("_sketch", F.lit(probability)).alias(name)
        for name, probability in quantiles.items()
    )
    n = F.kll_sketch_get_n_bigint("_sketch").alias("n")
    return sketches.select(*columns(keys), n, *estimates)


def bloom_block_count(key_count: int) -> int:
    """Return the number of Bloom filter blocks needed for up to ``key_count`` keys."""
    return max(1, math.ceil(key_count / _KEYS_PER_BLOCK))


def build_bloom_blocks(df: DataFrame, key: str, block_count: int) -> DataFrame:
    """Build a Bloom filter on ``key`` with one row per block, so it need not fit on one machine."""
    key_hash = _hash_key(df, key)
    words = (F.bit_or(mask).alias(word) for word, mask in _bloom_bits(key_hash).items())
    non_null_df = df.filter(to_column(key).isNotNull())
    return non_null_df.groupBy(F.pmod(key_hash, F.lit(block_count)).alias("block")).agg(
        *words
    )


def find_absent_keys(
    df: DataFrame, key: str, blocks: DataFrame, block_count: int
) -> DataFrame:
    """Return keys definitely not in a :func:`build_bloom_blocks` filter, with row counts ``n``."""
    key_hash = _hash_key(df, key)
    bit_checks = (
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in _bloom_bits(key_hash).items()
    )
    in_block = F.pmod(key_hash, F.lit(block_count)) == blocks["block"]
    might_contain = reduce(operator.and_, bit_checks, in_block)
    return (
        df.filter(to_column(key).isNotNull())
        .groupBy(to_column(key))
        .agg(F.count("*").alias("n"))
        .join(blocks, might_contain, "left_anti")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_merger", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE_GROUP)
    )


def _merge_key_sketches() -> list[Column]:
    return [
        F.sum("key_rows").alias("key_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


def _hash_key(df: DataFrame, key: str) -> Column:
    """Return a null-preserving 64-bit hash that is the same for equal integers of any width."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    value = to_column(key).cast("long") if is_integer else to_column(key)
    return F.when(value.isNotNull(), F.xxhash64(value))


def _bloom_bits(key_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word of a block, chosen by six bits of a second hash."""
    second_hash = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOCK_WORDS)
    )
    masks = (F.call_function("shiftleft", one, position) for position in positions)
    return {f"word_{i}": mask for i, mask in enumerate(masks)}
