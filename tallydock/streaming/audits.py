"""Streaming data quality audits. Each returns a writer for :func:`tallydock.streaming.sinks.start`.

After every micro-batch, the findings table matches a batch audit of all rows received so far.
Findings tables are created with :func:`tallydock.plans.merges.keyed_table`. ``partitioner``
partitions them on one of the audited keys, and a micro-batch reads and writes only the partitions
that contain its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallydock.functions.columns import to_column, columns, sort_key
from tallydock.operators.duplicates import aggregate_duplicate_groups
from tallydock.operators.periods import PeriodSpec, count_issues_per_key
from tallydock.plans.merges import (
    KEY_BLOCK,
    LOAD_BATCH,
    KeyPartitioner,
    merge_partitions,
    with_batch,
)
from tallydock.skew import Lookup
from tallydock.sources.folders import Spool
from tallydock.sources.tables import Table
from tallydock.streaming.sinks import Upserter, upsert_into


def monitor_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    findings: Table,
    partitioner: KeyPartitioner,
    *measures: Column,
) -> DataStreamWriter:
    """Report each duplicate key, with ``n_rows`` and ``measures``, as soon as it first repeats."""
    duplicates_df = partitioner.assign(aggregate_duplicate_groups(df, keys, *measures))
    partitioner.prepare(findings, duplicates_df.schema)
    return upsert_into(duplicates_df, findings, keys)


def monitor_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    findings: Table,
    partitioner: KeyPartitioner,
    *measures: Column,
) -> DataStreamWriter:
    """Report ``child_df`` keys, with ``n`` and ``measures``, until they appear in ``parent_df``.

    The streams are unioned into one aggregation, which keeps state per key, whereas a stream-stream
    join would keep every row.
    """
    key = partitioner.key
    is_parent = F.col("_is_check")
    combined_df = child_df.withColumn("_is_check", F.lit(False)).unionByName(
        parent_df.select(to_column(key), F.lit(True).alias("_is_check")),
        allowMissingColumns=True,
    )
    # Once the parent key arrives, the count becomes null and the upsert deletes the finding.
    orphan_count = F.when(~F.col("_known"), F.col("n"))
    updates_df = (
        combined_df.filter(to_column(key).isNotNull())
        .groupBy(to_column(key))
        .agg(
            F.count_if(~is_parent).alias("n"),
            *measures,
            F.bool_or(is_parent).alias("_known"),
        )
        .filter(F.col("n") > 0)
        .withColumn("n", orphan_count)
        .drop("_known")
        .transform(partitioner.assign)
    )
    partitioner.prepare(findings, updates_df.schema)
    return upsert_into(updates_df, findings, [key], keep=F.col("n").isNotNull())


def monitor_periods(
    history_df: DataFrame,
    spec: PeriodSpec,
    history_table: Table,
    findings: Table,
    partitioner: KeyPartitioner,
) -> DataStreamWriter:
    """Maintain gap and overlap counts per key as periods arrive in any order.

    A late period can fall anywhere in its key's history, so all periods are retained. They are
    stored in the keyed ``history_table`` because keyed streaming state would send a hot key to a
    single task. Only the keys present in a micro-batch are re-audited.
    """
    # Wrapping the keys in a struct makes the comparison null-safe.
    join_key = sort_key(spec.keys).alias("_key")
    batch_spool, key_spool, period_spool = (
        Spool(history_table.spark, "periods") for _ in range(3)
    )
    upserter = Upserter(
        findings, spec.keys, keep=F.col("n_overlaps") + F.col("n_gaps") > 0
    )

    def count_issues(df: DataFrame) -> DataFrame:
        return partitioner.assign(count_issues_per_key(df, spec))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_spool.hold(with_batch(batch_df, batch_id))
        # A retried batch replaces the rows written by its earlier attempt.
        is_other_batch = F.col(LOAD_BATCH) != batch_id
        merge_partitions(
            history_table,
            incoming_df,
            lambda df, is_new: df.filter(is_new | is_other_batch),
        )
        keys_df = incoming_df.select(join_key, F.lit(True).alias("_touched")).distinct()
        candidates_df = history_table.read_partitions(
            history_table.partitions_of(incoming_df)
        ).select("*", join_key)
        affected_df = (
            Lookup.of(keys_df, ["_key"], key_spool)
            .attach(candidates_df)
            .filter("_touched")
        )
        upserter.apply(
            count_issues(period_spool.hold(affected_df.select(*columns(spec.names))))
        )

    periods_df = partitioner.assign(history_df.select(*columns(spec.names)))
    partitioner.prepare(history_table, with_batch(periods_df, 0).schema)
    partitioner.prepare(
        findings, count_issues(history_table.read().drop(KEY_BLOCK).limit(0)).schema
    )
    return periods_df.writeStream.foreachBatch(process_batch)
