"""Jobs that repair the data quality issues found by audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column, columns, row_hash
from tallydock.operators.duplicates import (
    aggregate_duplicate_groups,
    deduplicate_by_arrival,
)
from tallydock.operators.identity import build_master_records, resolve_survivors
from tallydock.operators.period_rewrites import repair_periods
from tallydock.operators.periods import PeriodSpec, build_period_report
from tallydock.parallel import together
from tallydock.skew import Lookup, salted_rebalance
from tallydock.sources.folders import materialize
from tallydock.sources.tables import Table


def deduplicate_table(table: Table, arrival_col: str) -> DataFrame:
    """Deduplicate rows that differ only in ``arrival_col``, keeping the earliest.

    ``table`` must be partitioned by content, not by arrival, so duplicates share a partition. The
    job is safe to interrupt and rerun. Returns ``rows_before``, ``rows_after`` and the latest
    retained arrival for each partition.
    """
    table.recover()
    stored = table.read()
    partition_cols = columns(table.partition_by)
    content_hash = row_hash(
        name for name in stored.columns if name != arrival_col
    ).alias("_content")
    # Hashes only select candidates, so a collision adds a comparison but never drops a row.
    duplicate_groups = aggregate_duplicate_groups(
        stored, [F.struct(*partition_cols).alias("_partition"), content_hash]
    )
    row_counts = stored.groupBy(*partition_cols).agg(F.count("*").alias("rows_before"))
    candidates, counts_before = together(
        table.spark,
        lambda: Lookup.of(
            duplicate_groups.select("_content", "_partition"), ["_content"]
        ),
        lambda: materialize(row_counts, "partition-sizes"),
    )
    _rewrite_without_duplicates(table, arrival_col, content_hash, candidates)
    deduplicated = table.read().select(
        *partition_cols, to_column(arrival_col), F.lit(1).alias("_kept")
    )
    return (
        deduplicated.unionByName(counts_before, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.count("_kept").alias("rows_after"),
            F.max(to_column(arrival_col)).alias(f"last_{arrival_col}"),
        )
    )


def repair_history(
    history: DataFrame,
    periods: PeriodSpec,
    prefer: Sequence[str],
    table: Table,
    quarantine: Table,
) -> None:
    """Overwrite ``table`` with the repaired rows, quarantine the rest, and audit the result.

    Quarantined rows are tagged with ``repair_run``, a checksum of the run's input, so a retry
    replaces its own rows and preserves those from earlier repairs.
    """
    repaired, rejected = repair_periods(history, periods, prefer)
    checksum = F.sum(row_hash(history.columns).cast("decimal(38, 0)"))
    run_id = history.agg(F.hex(F.xxhash64(F.count("*"), checksum))).first()[0]
    rejected = rejected.withColumn("repair_run", F.lit(run_id))
    quarantine.recover()
    if quarantine.exists():
        previously_rejected = quarantine.read().filter(F.col("repair_run") != run_id)
        rejected = previously_rejected.unionByName(rejected, allowMissingColumns=True)
    # Write the quarantine first, because ``history`` may be read from ``table``.
    quarantine.replace(rejected)
    table.replace(repaired)
    if not build_period_report(table.read(), periods).isEmpty():
        raise RuntimeError(f"{table.name} still has gaps or overlaps after its repair")


def consolidate_accounts(
    accounts: DataFrame,
    key: str,
    merged_into: str,
    masters: Table,
    links: Table,
    quarantine: Table,
) -> None:
    """Write a master record per surviving account, account-to-survivor links, and null-key rows."""
    attribute_cols = [
        name for name in accounts.columns if name not in (key, merged_into)
    ]
    quarantine.replace(accounts.filter(to_column(key).isNull()))
    links.replace(resolve_survivors(accounts, key, merged_into))
    masters.replace(build_master_records(accounts, key, attribute_cols, links.read()))


def _rewrite_without_duplicates(
    table: Table, arrival_col: str, content_hash: Column, candidates: Lookup
) -> None:
    partition_values = candidates.rows.select("_partition.*")
    partitions = table.partitions_of(partition_values)
    if not partitions:
        return
    df = table.read_partitions(partitions)
    if not candidates.small:
        table.rewrite_partitions(
            deduplicate_by_arrival(df, arrival_col), partitions, may_empty=False
        )
        return
    flagged = candidates.attach(df.select("*", content_hash))
    is_candidate = F.col("_partition").isNotNull()
    unique_rows = flagged.filter(~is_candidate).select(*columns(df.columns))
    candidate_rows = flagged.filter(is_candidate).select(*columns(df.columns))
    deduplicated = salted_rebalance(
        deduplicate_by_arrival(candidate_rows, arrival_col),
        table.partition_by,
        partition_values,
    )
    table.unshuffled().rewrite_partitions(
        unique_rows.union(deduplicated), partitions, may_empty=False
    )
