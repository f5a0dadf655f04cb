"""Running balances computed from deltas rather than from daily snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null, to_column, columns
from tallydock.functions.dates import utc_date
from tallydock.operators.duplicates import keep_greatest
from tallydock.operators.ordered import KeyOrder, running_sum
from tallydock.operators.periods import PeriodSpec
from tallydock.sources.folders import materialize


def daily_membership(
    history: DataFrame,
    periods: PeriodSpec,
    group: str,
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Count keys and their changes per ``group`` at each midnight from ``first_date`` to ``last_date``.

    Returns ``snapshot_date``, the group, ``members``, ``members_in`` and ``members_out`` where any
    count is positive. A key's latest period supersedes earlier ones, even after it has ended. Bounds
    are wall-clock times. A period yields two deltas regardless of its length, and only the totals
    are exploded to daily rows.
    """
    day = F.col("snapshot_date")
    members = F.col("members")
    ranges = _snapshot_ranges(
        history, periods, group, F.date_sub(F.lit(first_date), 1), F.lit(last_date)
    )
    changes = _membership_changes(ranges, periods, group).filter(day <= last_date)
    # A group has at most one row per date here.
    group_window = Window.partitionBy(to_column(group)).orderBy(day)
    valid_to = F.coalesce(
        F.date_sub(F.lead(day).over(group_window), 1), F.lit(last_date)
    )
    running_total = F.sum(F.col("members_in") - F.col("members_out")).over(group_window)
    change_columns = (
        F.when(F.col("_day") == day, F.col(name)).otherwise(0).alias(name)
        for name in ("members_in", "members_out")
    )
    return (
        changes.withColumns({"members": running_total, "_until": valid_to})
        .withColumn("_day", F.explode(F.sequence(day, "_until")))
        .select(
            F.col("_day").alias("snapshot_date"),
            to_column(group),
            members,
            *change_columns,
        )
        .filter((day >= first_date) & (members + F.col("members_out") > 0))
    )


def flow_balance(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and running balance extremes per ``flow_date`` and station.

    ``bikes_needed`` is how far the balance falls below its start-of-day value, and ``docks_needed``
    is how far it rises above. Events with the same timestamp are applied together.
    """
    keys = ["flow_date", "station_id"]
    balance = F.col("balance")
    events = (
        F.struct(
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_date").alias("at"),
        )
        for side in ("start", "end")
    )
    event_counts = materialize(
        trips.select(F.posexplode(F.array(*events)).alias("arrives", "event"))
        .select("arrives", "event.*")
        .dropna()
        .groupBy(utc_date(F.col("at")).alias("flow_date"), "station_id", "at")
        .agg(
            F.sum(1 - F.col("arrives")).alias("departures"),
            F.sum("arrives").alias("arrivals"),
        ),
        "flows",
    )
    running_balance = running_sum(F.col("arrivals") - F.col("departures"))
    return (
        KeyOrder.fit(event_counts, keys, ["at"])
        .scan(event_counts, balance=running_balance)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("departures", "arrivals")),
            F.greatest(-F.min(balance), F.lit(0)).alias("bikes_needed"),
            F.greatest(F.max(balance), F.lit(0)).alias("docks_needed"),
        )
    )


def _snapshot_ranges(
    history: DataFrame,
    periods: PeriodSpec,
    group: str,
    first_date: Column,
    last_date: Column,
) -> DataFrame:
    """Return each period's effective snapshot range, ``_from`` to ``_to``; at most one per key and day."""
    start = to_column(periods.start)
    end = to_column(periods.end)
    keys = columns(periods.keys)
    next_midnight = F.date_add(
        start.cast("date"), (start > start.cast("date")).cast("int")
    )
    candidates = history.filter(all_not_null([*periods.keys, periods.start])).select(
        *keys,
        F.greatest(next_midnight, first_date).alias("_from"),
        start,
        end,
        to_column(group),
    )
    order_by = [periods.start, "_open", periods.end, group]
    candidates = candidates.filter(F.col("_from") <= last_date).withColumn(
        "_open", end.isNull()
    )
    next_start = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    return (
        keep_greatest(candidates, [*periods.keys, "_from"], order_by)
        .withColumn(
            "_to", F.least(end.cast("date"), F.date_sub(next_start, 1), last_date)
        )
        .filter(F.col("_from") <= F.col("_to"))
    )


def _membership_changes(
    ranges: DataFrame, periods: PeriodSpec, group: str
) -> DataFrame:
    """Count entries and exits per group and date. They cancel out for a key that stays in its group."""
    boundaries = F.posexplode(F.array(F.date_add("_to", 1), "_from")).alias(
        "_joins", "snapshot_date"
    )
    delta = F.col("_step")
    return (
        ranges.select(*columns([*periods.keys, group]), boundaries)
        .groupBy(*columns([*periods.keys, group]), "snapshot_date")
        .agg(F.sum(2 * F.col("_joins") - 1).alias("_step"))
        .groupBy(to_column(group), "snapshot_date")
        .agg(
            F.count_if(delta > 0).alias("members_in"),
            F.count_if(delta < 0).alias("members_out"),
        )
    )
