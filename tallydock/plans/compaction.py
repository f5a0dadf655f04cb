"""Small-file compaction and file sizing for tables partitioned by a single column."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column
from tallydock.session import get_shuffle_partitions
from tallydock.skew import join_skew_metadata, distribution_hash
from tallydock.sources.folders import materialize
from tallydock.sources.literals import create_literal_df
from tallydock.sources.tables import Table


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per partition, reading no data columns."""
    partition_column = to_column(table.partition_by[0])
    files_df = (
        table.read()
        .select(partition_column, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    aggregations = F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    return files_df.groupBy(partition_column).agg(*aggregations)


def compact(table: Table, target_bytes: int = 128 << 20) -> DataFrame:
    """Compact partitions that have more files than needed at ``target_bytes`` per file.

    Other partitions are not opened. The job is safe to interrupt and rerun. Returns
    :func:`get_partition_file_stats` from before compaction.
    """
    # Recover an interrupted run without a shuffle, so no file is larger than one scan partition.
    table.unshuffled().recover()
    stats_df = materialize(get_partition_file_stats(table), "file-sizes")
    target_files = F.ceil(F.col("bytes") / target_bytes)
    compaction_targets = dict(
        stats_df.filter(F.col("files") > target_files)
        .select(stats_df[0], target_files)
        .collect()
    )
    if compaction_targets:
        repartition = partial(
            _repartition_by_group,
            group=to_column(table.partition_by[0]),
            tasks=compaction_targets,
        )
        table.rewrite_partitions(
            table.read_partitions(compaction_targets),
            compaction_targets,
            False,
            repartition,
        )
    return stats_df


def append_by_delivery(table: Table, df: DataFrame, delivery: Column) -> None:
    """Append a backlog in a single write, with each file containing rows from only one delivery."""
    row_counts = dict(df.groupBy(delivery).count().collect())
    total_rows = sum(row_counts.values())
    num_partitions = get_shuffle_partitions(table.spark)
    tasks = {
        value: 1 + count * num_partitions // total_rows
        for value, count in row_counts.items()
    }
    table.unshuffled().append(
        _repartition_by_group(df, delivery, tasks) if tasks else df
    )


def _repartition_by_group(
    df: DataFrame, group: Column, tasks: dict[object, int]
) -> DataFrame:
    """Distribute each ``group`` evenly over the number of dedicated partitions set in ``tasks``."""
    tagged_df = df.withColumn("_group", group)
    task_ranges = []
    total_tasks = 0
    for value, count in tasks.items():
        task_ranges.append((value, total_tasks, count))
        total_tasks += count
    ddl = f"_group {tagged_df.schema['_group'].dataType.simpleString()}, _first int, _tasks int"
    joined_df = join_skew_metadata(
        tagged_df, create_literal_df(df.sparkSession, task_ranges, ddl), ["_group"]
    )
    partition_id = (
        F.col("_first") + F.pmod(distribution_hash(df), F.col("_tasks"))
    ).cast("int")
    partitioned_df = joined_df.withColumn("_task", partition_id).repartitionById(
        total_tasks, "_task"
    )
    return partitioned_df.drop("_group", "_first", "_tasks", "_task")
