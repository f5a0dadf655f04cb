"""Replay stored rows through a streaming job to backfill its tables or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallydock.parallel import together
from tallydock.session import get_shuffle_partitions
from tallydock.sources.folders import create_scratch_folder
from tallydock.sources.shards import read_unpacked, unpack_lines
from tallydock.streaming.sinks import run_available_now

_STATE_PARTITION_ROWS = 1_000_000


class Feed:
    """A streaming source backed by batches written in order as Parquet files to a scratch folder."""

    def __init__(self, batches: Sequence[DataFrame]) -> None:
        self.batches = batches
        self.spark = batches[0].sparkSession
        self.inbox = create_scratch_folder(self.spark, "inbox")

    def deliver(self, batch: DataFrame) -> None:
        """Append one batch to the input folder."""
        batch.write.mode("append").parquet(self.inbox)

    def stream(self) -> DataFrame:
        """Read the input folder as a stream, using the schema of the first batch."""
        return self.spark.readStream.schema(self.batches[0].schema).parquet(self.inbox)


class ShardFeed(Feed):
    """A streaming source backed by batches of ``file_path, line_text`` written as text shards."""

    def deliver(self, batch: DataFrame) -> None:
        """Write one batch to the input folder as text shards."""
        unpack_lines(batch, self.inbox)

    def stream(self) -> DataFrame:
        """Read the lines of the shards in the input folder as a stream."""
        return read_unpacked(self.spark, self.inbox, streaming=True)


def replay(job: Callable[..., DataStreamWriter], *feeds: Feed) -> None:
    """Run ``job`` with one stream per feed, restarting from the checkpoint between batches."""
    spark = feeds[0].spark
    checkpoint = create_scratch_folder(spark, "progress")
    writer = job(*(feed.stream() for feed in feeds))
    state_partitions = _estimate_state_partitions(spark, feeds)
    for batches in zip(*(feed.batches for feed in feeds), strict=True):
        together(
            spark,
            *(partial(feed.deliver, batch) for feed, batch in zip(feeds, batches)),
        )
        run_available_now(spark, writer, checkpoint, state_partitions)


def _estimate_state_partitions(spark: SparkSession, feeds: Sequence[Feed]) -> int:
    """Estimate the number of state partitions from the total row count.

    Unlike a shuffle partition, each state partition costs a commit per batch even when empty.
    """
    max_partitions = get_shuffle_partitions(spark)
    cores = spark.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    row_count = sum(
        together(spark, *(batch.count for feed in feeds for batch in feed.batches))
    )
    return min(max_partitions, max(cores, row_count // _STATE_PARTITION_ROWS))
