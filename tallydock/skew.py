"""Data skew handling for joins, writes and row expansion.

Hot keys are detected by sampling. The sample affects only how rows are partitioned, never the
result. The detected keys are materialized before the main job starts, so a retried task assigns
every row to the same partition as the failed attempt.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    NumericType,
    StructType,
    VariantType,
)

from tallydock.functions.columns import to_column, columns
from tallydock.session import (
    MAX_BROADCAST_BYTES,
    MIN_TASK_ROWS,
    get_setting,
    get_shuffle_partitions,
)
from tallydock.sources.folders import Spool

# Number of salt buckets that make up one task. A key is hot if it has more rows than an average
# task, in which case its rows are split into salt buckets.
SHARES_PER_TASK = 4

# Cap on the task count used to estimate skew. This bounds the sample size, the number of hot keys
# and the broadcast skew metadata, regardless of table size.
_MAX_TASKS = 16_384

_SAMPLES_PER_SHARE = 16
_STREAM_SALTS = 32
_REPEAT_CHUNK = 65_536
_FIELD_BYTES = 16


@dataclass(frozen=True)
class SkewSample:
    """A uniform sample in which ``per_share`` sampled rows represent one salt bucket."""

    rows: DataFrame
    per_share: int


def sample_for_skew(df: DataFrame, row_count: int | None = None) -> SkewSample | None:
    """Sample ``df`` for skew detection, or return ``None`` if it fits in a single task."""
    total_rows = df.count() if row_count is None else row_count
    rows_per_task = _target_rows_per_task(df.sparkSession, total_rows)
    if total_rows <= rows_per_task:
        return None
    rows_per_bucket = math.ceil(rows_per_task / SHARES_PER_TASK)
    samples_per_bucket = min(_SAMPLES_PER_SHARE, rows_per_bucket)
    return SkewSample(
        df.sample(samples_per_bucket / rows_per_bucket, seed=0), samples_per_bucket
    )


def to_literal_relation(summary_df: DataFrame) -> DataFrame | None:
    """Collect a :class:`SkewSample` summary into a literal relation; return ``None`` if empty."""
    arrow_table = summary_df.toArrow()
    return (
        summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
        if arrow_table.num_rows
        else None
    )


def join_skew_metadata(
    df: DataFrame, metadata_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``metadata_df`` (one row per hot key or bucket) with a null-safe broadcast join."""
    aliases = {key: f"_noted_{index}" for index, key in enumerate(keys)}
    join_conditions = (
        to_column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    broadcast_df = F.broadcast(metadata_df.withColumnsRenamed(aliases))
    return df.join(broadcast_df, reduce(operator.and_, join_conditions), "left").drop(
        *aliases.values()
    )


def distribution_hash(df: DataFrame) -> Column:
    """Return a hash that distributes the rows of ``df`` evenly and is stable across task retries.

    Column values separate distinct rows, and the input partition ID separates duplicates.
    """
    hashable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    ]
    return F.xxhash64(*columns(hashable_cols), F.spark_partition_id())


def hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame | None:
    """Return the hot keys of ``df`` with their salt counts in ``_ways``, or ``None`` if no skew."""
    sample = sample_for_skew(df.select(*columns(keys)), row_count)
    if sample is None:
        return None
    num_salts = F.ceil(F.count("*") / sample.per_share).alias("_ways")
    salt_counts_df = sample.rows.groupBy(*columns(keys)).agg(num_salts)
    return to_literal_relation(salt_counts_df.filter(F.col("_ways") > SHARES_PER_TASK))


def with_salt(df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    """Add a ``_salt`` column that splits each hot key into buckets and is 0 for other keys."""
    return (
        join_skew_metadata(df, hot_keys_df, keys)
        .withColumn("_salt", F.pmod(distribution_hash(df), _salt_count()))
        .drop("_ways")
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their left rows across tasks.

    Adaptive query execution (AQE) cannot split a skewed partition when the other side comes
    directly from an aggregation, which is the usual case for lookups.
    """
    if hot_keys_df is None:
        return left_df.join(right_df, list(keys), how)
    replicated_df = (
        join_skew_metadata(right_df, hot_keys_df, keys)
        .withColumn("_salt", _explode_salts(_salt_count()))
        .drop("_ways")
    )
    return (
        with_salt(left_df, keys, hot_keys_df)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_rebalance(
    df: DataFrame, keys: Sequence[str], keyed_like: DataFrame | None = None
) -> DataFrame:
    """Rebalance ``df`` by partition key for a write, salting hot partitions across tasks.

    AQE alone can miss a hot key, because shuffles with many partitions report average block sizes.
    A write has few partitions, so one count over ``df``, or ``keyed_like``, gives all their sizes.
    """
    spark = df.sparkSession
    counts_df = (
        (keyed_like or df).groupBy(*columns(keys)).agg(F.count("*").alias("_ways"))
    )
    counts_arrow = counts_df.toArrow()
    row_counts = counts_arrow["_ways"].to_numpy()
    rows_per_task = _target_rows_per_task(spark, int(row_counts.sum()))
    if not (row_counts > rows_per_task).any():
        return df.hint("rebalance", *columns(keys))
    hot_keys_df = spark.createDataFrame(
        counts_arrow.filter(row_counts > rows_per_task), counts_df.schema
    )
    hot_keys_df = hot_keys_df.withColumn(
        "_ways", F.ceil(F.col("_ways") * SHARES_PER_TASK / rows_per_task)
    )
    return (
        with_salt(df, keys, hot_keys_df)
        .hint("rebalance", *columns([*keys, "_salt"]))
        .drop("_salt")
    )


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table with one row per key, sized once to choose the join strategy."""

    rows: DataFrame
    keys: Sequence[str]
    small: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], spool: Spool | None = None
    ) -> Lookup:
        """Materialize ``df`` and check whether it is small enough to broadcast."""
        lookup_df = (spool or Spool(df.sparkSession, "lookup")).hold(df)
        row_bytes = sum(
            _estimate_bytes(to_column(field.name), field.dataType)
            for field in lookup_df.schema
        )
        total_bytes = lookup_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
        return cls(
            lookup_df,
            keys,
            total_bytes <= get_setting(df.sparkSession, MAX_BROADCAST_BYTES),
        )

    def attach(self, df: DataFrame, keyed_like: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup to a batch or stream, broadcasting small lookups to avoid a shuffle.

        ``keyed_like`` is an optional DataFrame with the same keys as ``df`` but cheaper to sample.
        """
        keys = list(self.keys)
        if self.small:
            return df.join(F.broadcast(self.rows), keys, "left")
        if df.isStreaming:
            # A stream's hot keys are not known in advance, so salt every key.
            num_salts = F.lit(_STREAM_SALTS)
            salted_df = df.withColumn("_salt", F.pmod(distribution_hash(df), num_salts))
            replicated_df = self.rows.withColumn("_salt", _explode_salts(num_salts))
            return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")
        hot_keys_df = hot_keys(df if keyed_like is None else keyed_like, keys)
        return salted_join(df, self.rows, keys, "left", hot_keys_df)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, splitting large counts into chunks across tasks."""
    repeat_count = to_column(count_column)
    chunk_start = F.col("_first")
    chunk_end = F.least(repeat_count, chunk_start + _REPEAT_CHUNK - 1)
    chunks_df = df.filter(repeat_count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), repeat_count, F.lit(_REPEAT_CHUNK)))
    )
    return (
        chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("_copy", F.explode(F.sequence(chunk_start, chunk_end)))
        .drop(count_column, "_first", "_copy")
    )


def _target_rows_per_task(spark: SparkSession, total_rows: int) -> float:
    return max(
        get_setting(spark, MIN_TASK_ROWS),
        total_rows / min(_MAX_TASKS, get_shuffle_partitions(spark)),
    )


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    """Return a conservative (high) estimate of a value's in-memory size when broadcast."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_bytes(column[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, F.lit(_FIELD_BYTES))
    if isinstance(data_type, NumericType | BooleanType):
        return F.lit(_FIELD_BYTES)
    return F.zeroifnull(F.octet_length(column.cast("string"))) + _FIELD_BYTES


def _salt_count() -> Column:
    return F.coalesce(F.col("_ways"), F.lit(1))


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
