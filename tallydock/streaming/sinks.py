"""Idempotent streaming sinks and helpers for starting streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallydock.functions.columns import to_column, columns
from tallydock.plans.merges import merge_partitions
from tallydock.session import SHUFFLE_PARTITIONS, configured
from tallydock.sources.folders import Spool
from tallydock.sources.tables import Table

# State grows with the number of keys, and Spark's default store holds all of it on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


class Upserter:
    """Upserts micro-batches into a partitioned table.

    Each batch must contain the full new row for every changed key, and the keys must determine the
    partition. A key whose new row fails the ``keep`` predicate is deleted.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        self._table = table
        self._keys = keys
        self._keep = keep
        self._spool = Spool(table.spark, "micro-batch")

    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the affected partitions."""
        # The merge reads the batch twice, and a stateful batch may be computed only once.
        staged_df = self._spool.hold(batch_df)
        merge_partitions(
            self._table, staged_df, self._newest, may_delete=self._keep is not None
        )

    def _newest(self, df: DataFrame, is_incoming: Column) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_df = df.groupBy(*columns(self._keys)).agg(
            *(
                F.max_by(to_column(name), is_incoming).alias(name)
                for name in value_columns
            )
        )
        return latest_df if self._keep is None else latest_df.filter(self._keep)


def upsert_into(
    updates: DataFrame, table: Table, keys: Sequence[str], keep: Column | None = None
) -> DataStreamWriter:
    """Write the changed rows of a streaming aggregate to ``table`` with an :class:`Upserter`."""
    table.prepare(updates.schema)
    upserter = Upserter(table, keys, keep)
    writer = updates.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, batch_id: upserter.apply(batch_df))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query, or resume it from ``checkpoint``, using the RocksDB state store by default.

    ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
    after the first start.
    """
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _ROCKSDB_STATE_CONF.items()
    }
    if state_partitions:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    # The query copies the session config on start, so the overrides can be reverted afterwards.
    with _QUERY_START_LOCK, configured(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Like :func:`start`, but process all available data and then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint, state_partitions
    ).awaitTermination()
