"""Duplicate audits and deduplication. Comparisons are null-safe and strings must match exactly.

Keys are counted with aggregates, so partial aggregation collapses hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import (
    Field,
    to_column,
    columns,
    concat_matching_names,
    row_hash,
)
from tallydock.session import MAX_BROADCAST_BYTES, get_setting
from tallydock.skew import Lookup
from tallydock.sources.folders import Spool

# Broadcast size in bytes of one 64-bit bitmap word, including its index.
_WORD_BYTES = 64


def find_duplicate_keys(df: DataFrame, keys: Sequence[Field]) -> DataFrame:
    """Each value of ``keys``, which are names or expressions, that occurs more than once."""
    return aggregate_duplicate_groups(df, keys, count="_n_rows").drop("_n_rows")


def aggregate_duplicate_groups(
    df: DataFrame, keys: Sequence[Field], *measures: Column, count: str = "n_rows"
) -> DataFrame:
    """Return each duplicate key with its row ``count`` and any additional aggregates."""
    key_counts = df.groupBy(*columns(keys)).agg(F.count("*").alias(count), *measures)
    return key_counts.filter(to_column(count) > 1)


def find_duplicate_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, distinct row count and differing columns of each non-null duplicate key."""

    def has_conflict(name: str) -> Column:
        value = to_column(name)
        partly_null = F.bool_or(value.isNull()) & F.bool_or(value.isNotNull())
        return partly_null | (F.min(value) != F.max(value))

    differing_columns = concat_matching_names(
        {name: has_conflict(name) for name in df.columns if name not in keys}
    )
    # Most keys are unique, so find the duplicate keys before shuffling any full rows.
    duplicate_keys = Lookup.of(
        aggregate_duplicate_groups(df, keys, count="_n_rows"), keys
    )
    return (
        duplicate_keys.attach(df)
        .filter(F.col("_n_rows").isNotNull())
        .groupBy(*columns(df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*columns(keys))
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            differing_columns.alias("differing_columns"),
        )
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], spool: Spool
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and rows that may be duplicates.

    Only keys are shuffled. Duplicate keys are hashed into a bitmap (a single-hash Bloom filter),
    stored in ``spool`` and sized to fit the broadcast limit. The fuller it is, the more unique rows
    end up in the second DataFrame as false positives.
    """
    n_words = max(1, get_setting(df.sparkSession, MAX_BROADCAST_BYTES) // _WORD_BYTES)
    key_hash = row_hash(keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    keys_by_word = find_duplicate_keys(df, keys).groupBy(word_index.alias("_word"))
    bitmap = spool.hold(keys_by_word.agg(F.bit_or(bit_mask).alias("_bits")))
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    output_columns = columns(df.columns)
    return joined.filter(is_unique).select(*output_columns), joined.filter(
        ~is_unique
    ).select(*output_columns)


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that ranks highest by ``order_by``. Nulls rank lowest.

    The remaining columns break ties, so the result does not depend on input row order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*columns([*order_by, *tiebreakers]))).alias("_best")
    deduplicated = (
        df.groupBy(*columns(keys)).agg(max_row).select(*columns(keys), "_best.*")
    )
    return deduplicated.select(*columns(df.columns))


def deduplicate_by_arrival(df: DataFrame, arrival_column: str) -> DataFrame:
    """Deduplicate rows that differ only in ``arrival_column``, keeping the earliest arrival."""
    content_columns = columns(name for name in df.columns if name != arrival_column)
    deduplicated = df.groupBy(*content_columns).agg(
        F.min(to_column(arrival_column)).alias(arrival_column)
    )
    return deduplicated.select(*columns(df.columns))


def reconcile(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between ``source`` and ``landed``, with both counts."""
    from_source = F.col("_from_source")
    return (
        source.withColumn("_from_source", F.lit(True))
        .unionByName(landed.withColumn("_from_source", F.lit(False)))
        .groupBy(*columns(source.columns))
        .agg(
            F.count_if(from_source).alias("source_rows"),
            F.count_if(~from_source).alias("landed_rows"),
        )
        .filter(F.col("source_rows") != F.col("landed_rows"))
    )


def find_mismatched_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys whose row count or sum of row hashes differs between two copies of a table.

    Unlike :func:`reconcile`, this shuffles one partial aggregate per key and task instead of full rows.
    """
    sign = F.col("_sign")
    checksum = row_hash(left.columns).cast("decimal(20, 0)")
    return (
        left.withColumn("_sign", F.lit(1))
        .unionByName(right.withColumn("_sign", F.lit(-1)))
        .groupBy(*columns(keys))
        .agg(((F.sum(sign) != 0) | (F.sum(sign * checksum) != 0)).alias("_differs"))
        .filter("_differs")
        .drop("_differs")
    )
