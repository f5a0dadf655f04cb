"""Merge batches into stored tables. Merges are idempotent: replaying a batch changes nothing."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tallydock.functions.columns import to_column, columns
from tallydock.functions.dates import date_range, contiguous_date_ranges
from tallydock.operators.duplicates import keep_greatest, split_duplicate_candidates
from tallydock.operators.facts import TOTAL_COLUMNS, daily_totals, with_mean_duration
from tallydock.operators.snapshots import (
    ExportLayout,
    get_export_dates,
    upsert_dimension,
    update_history,
)
from tallydock.parallel import together
from tallydock.sources.folders import Workspace
from tallydock.sources.literals import create_literal_df
from tallydock.sources.tables import Table

log = logging.getLogger(__name__)

KEY_BLOCK = "key_block"
LOAD_BATCH = "load_batch"

_MIN_BLOCKS = 16
_KEY_BLOCKS = "tallydock.keyBlocks"
_MERGED_EXPORTS = "tallydock.mergedExports"


@dataclass(frozen=True)
class KeyPartitioner:
    """Partitions a table by key, so that a merge reads only the partitions its batch affects.

    With a ``span``, integer keys are range-partitioned into ranges of that width. Recent sequential
    ids then fall in few partitions, and new ids never land in old ones. Otherwise keys are
    hash-partitioned into ``count`` partitions.
    """

    key: str
    span: int | None = None
    count: int = _MIN_BLOCKS

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, rows_per_partition: int = 4_000_000
    ) -> KeyPartitioner:
        """Size the partitions of a new table from the key distribution of ``df``."""
        num_partitions = max(_MIN_BLOCKS, math.ceil(df.count() / rows_per_partition))
        if not isinstance(df.schema[key].dataType, IntegralType):
            return cls(key, count=num_partitions)
        # Use the interquartile range: placeholder and mistyped ids are outliers that would
        # inflate the span of every partition.
        keys = df.select(to_column(key)).distinct()
        quartiles = keys.agg(F.percentile_approx(to_column(key), [0.25, 0.75])).first()[
            0
        ]
        if not quartiles or quartiles[0] == quartiles[1]:
            return cls(key, count=num_partitions)
        return cls(
            key, span=math.ceil(2 * (quartiles[1] - quartiles[0]) / num_partitions)
        )

    @classmethod
    def of(cls, table: Table) -> KeyPartitioner | None:
        """Return the partitioner that ``table`` was created with, if any."""
        layout_json = table.properties().get(_KEY_BLOCKS)
        return cls(**json.loads(layout_json)) if layout_json else None

    def prepare(self, table: Table, schema: StructType) -> None:
        """Create a :func:`keyed_table` with this layout, or raise if it has a different one."""
        table.prepare(schema, {_KEY_BLOCKS: json.dumps(asdict(self))})
        if self.of(table) != self:
            raise ValueError(f"{table.name} is not laid out in {self}")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition column of a :func:`keyed_table`."""
        if self.span:
            partition_id = F.call_function(
                "div", to_column(self.key).cast("long"), F.lit(self.span)
            )
        else:
            partition_id = F.pmod(F.xxhash64(to_column(self.key)), F.lit(self.count))
        return df.withColumn(KEY_BLOCK, F.zeroifnull(partition_id))


def keyed_table(spark: SparkSession, name: str) -> Table:
    """Return the named table, partitioned by :class:`KeyPartitioner`."""
    return Table(spark, name, (KEY_BLOCK,))


def batch_table(spark: SparkSession, name: str) -> Table:
    """Return the named table, partitioned by batch so a replay overwrites its own partition."""
    return Table(spark, name, (LOAD_BATCH,))


def with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the partition column of a :func:`batch_table`."""
    return df.withColumn(LOAD_BATCH, F.lit(batch_id).cast("long"))


def merge_partitions(
    table: Table,
    changes: DataFrame,
    resolve: Callable[[DataFrame, Column], DataFrame],
    may_delete: bool = False,
    keys: Sequence[str] = (),
) -> None:
    """Merge ``changes`` into ``table``, reading and rewriting only the affected partitions.

    ``resolve`` receives the union of their existing rows and the changes, and a boolean column
    that is true for the changes. It returns the new contents of those partitions.

    Pass ``keys`` if ``resolve`` handles each key independently and leaves single-row keys
    unchanged. Those rows then bypass it, and unchanged partitions are not rewritten.
    """
    combined = changes.withColumn("_incoming", F.lit(True))
    is_incoming = F.col("_incoming")
    table.prepare(resolve(combined, is_incoming).drop("_incoming").schema)
    partitions = table.partitions_of(changes)
    if not partitions:
        return
    stored = table.read_partitions(partitions).select(
        *columns(changes.columns), F.lit(False)
    )
    combined = combined.union(stored)
    if not keys:
        merged = resolve(combined, is_incoming).drop("_incoming")
        table.rewrite_partitions(merged, partitions, may_empty=may_delete)
        return
    with Workspace(table.spark, "merge") as workspace:
        unique, candidates = split_duplicate_candidates(
            combined, keys, workspace.spool()
        )
        inserts, unchanged = (
            unique.filter(cond).drop("_incoming")
            for cond in (is_incoming, ~is_incoming)
        )
        resolved = workspace.spool().hold(
            resolve(candidates, is_incoming).drop("_incoming")
        )
        if not may_delete:
            previous = candidates.filter(~is_incoming).select(
                *columns(resolved.columns)
            )
            partitions = table.partitions_of(
                inserts.unionByName(resolved.subtract(previous))
            )
        if partitions:
            # Unchanged rows are already read by partition, so only the upserts need a shuffle.
            upserts = table.in_partitions(inserts.unionByName(resolved), partitions)
            rebalanced = upserts.hint("rebalance", *columns(table.partition_by))
            merged = rebalanced.unionByName(table.in_partitions(unchanged, partitions))
            table.unshuffled().rewrite_partitions(
                merged, partitions, may_empty=may_delete
            )


def upsert_latest(
    batch: DataFrame,
    batch_id: int,
    partitioner: KeyPartitioner,
    order_by: Sequence[str],
    table: Table,
    quarantine: Table,
) -> None:
    """Upsert into a :func:`keyed_table`, keeping the row with the greatest ``order_by`` per key.

    Batches may arrive in any order. Null-key rows go to ``quarantine``, a :func:`batch_table`.
    """
    has_key = to_column(partitioner.key).isNotNull()
    changes = partitioner.assign(batch.filter(has_key))
    null_key_rows = with_batch(batch.filter(~has_key), batch_id)
    partitioner.prepare(table, changes.schema)

    def keep_latest(df: DataFrame, is_incoming: Column) -> DataFrame:
        return keep_greatest(df.drop(is_incoming), [partitioner.key], order_by)

    together(
        table.spark,
        lambda: merge_partitions(table, changes, keep_latest, keys=[partitioner.key]),
        lambda: quarantine.unshuffled().replace_partitions(null_key_rows),
    )


def merge_fact(
    trips: DataFrame,
    batch_id: int,
    fact: Table,
    batch_log: Table,
    station_col: str = "start_station_id",
) -> None:
    """Add a batch of trips to a fact partitioned by ``trip_date``, without reading earlier trips.

    ``batch_log``, a :func:`batch_table`, records applied batches so a replay is skipped without
    being read. Each fact row also lists its batches, so retrying a partially failed merge does not
    double count.
    """
    if str(batch_id) in batch_log.partitions():
        log.info("Batch %d is already in %s", batch_id, fact.name)
        return

    def merge_totals(df: DataFrame, is_incoming: Column) -> DataFrame:
        already_applied = F.bool_or(
            ~is_incoming & F.array_contains("batches", batch_id)
        )
        totals = (
            F.when(already_applied, F.sum(F.when(~is_incoming, F.col(name))))
            .otherwise(F.sum(name))
            .alias(name)
            for name in TOTAL_COLUMNS
        )
        batches = F.array_distinct(F.flatten(F.collect_list("batches"))).alias(
            "batches"
        )
        merged = with_mean_duration(
            df.groupBy("trip_date", station_col).agg(*totals, batches)
        )
        return merged.withColumn("last_batch", F.array_max("batches"))

    batch_totals = daily_totals(trips, keys=[station_col]).withColumn(
        "batches", F.lit([batch_id])
    )
    merge_partitions(fact, batch_totals, merge_totals)
    entry = create_literal_df(fact.spark, [(batch_id,)], f"{LOAD_BATCH} bigint")
    batch_log.unshuffled().replace_partitions(
        entry.withColumn("applied_at", F.current_timestamp())
    )


def merge_dimension(exports: DataFrame, layout: ExportLayout, table: Table) -> None:
    """Upsert exports, in any order, into a dimension that soft-deletes closed keys as inactive."""
    stored, merged_dates = _read_merge_state(table)
    dates = [*merged_dates, *get_export_dates(exports, layout)]
    latest_date = max(dates, default=None)
    table.replace(
        upsert_dimension(stored, exports, layout, latest_date),
        _build_progress_properties(dates),
    )


def merge_history(exports: DataFrame, layout: ExportLayout, table: Table) -> None:
    """Merge full exports, in any order, into a history table without reading earlier exports.

    A redelivered export replaces its earlier delivery.
    """
    stored, merged_dates = _read_merge_state(table)
    incoming_dates = get_export_dates(exports, layout)
    history = update_history(stored, exports, layout, incoming_dates, merged_dates)
    table.replace(history, _build_progress_properties([*merged_dates, *incoming_dates]))


def _read_merge_state(table: Table) -> tuple[DataFrame | None, list[date]]:
    """Return the stored rows and the merged export dates, which are always written together."""
    table.recover()
    if not table.exists():
        return None, []
    ranges = (
        interval.split("/") for interval in table.properties()[_MERGED_EXPORTS].split()
    )
    return table.read(), [
        day for bounds in ranges for day in date_range(*map(date.fromisoformat, bounds))
    ]


def _build_progress_properties(dates: Sequence[date]) -> dict[str, str]:
    return {
        _MERGED_EXPORTS: " ".join(
            f"{first}/{last}" for first, last in contiguous_date_ranges(dates)
        )
    }
