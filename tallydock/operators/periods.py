"""Audits of validity periods: gaps, overlaps and invalid bounds.

A key's periods are ordered by start, then end, with nulls first. The gap and overlap audits
compare only adjacent periods and report the earlier of the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null, to_column, columns
from tallydock.functions.dates import column_to_date, add_interval
from tallydock.operators.duplicates import keep_greatest
from tallydock.operators.ordered import KeyOrder, lead_value, running_sum
from tallydock.skew import hot_keys, repeat_rows, salted_join

NEXT_START = "next_start_date"


@dataclass(frozen=True)
class PeriodSpec:
    """The key, start and end columns of a history table, and its gap tolerance."""

    keys: Sequence[str]
    start: str = "start_dttm"
    end: str = "end_dttm"
    tolerance: timedelta = timedelta(days=1)

    @property
    def names(self) -> list[str]:
        """The key, start and end column names."""
        return [*self.keys, self.start, self.end]

    def is_sound(self, allow_empty: bool) -> Column:
        """Check that a period has a non-null key and start, and is open-ended or not reversed."""
        start = to_column(self.start)
        end = to_column(self.end)
        has_ordered_bounds = end >= start if allow_empty else end > start
        return all_not_null([*self.keys, self.start]) & (
            end.isNull() | has_ordered_bounds
        )

    def is_gap(self, history: DataFrame, end: Column, next_start: Column) -> Column:
        """Check whether the interval between two bounds from ``history`` exceeds the tolerance."""
        return (
            add_interval(end, history.schema[self.end].dataType, self.tolerance)
            < next_start
        )


def with_next_start(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return the key and bounds of every row, with the start of the key's next period."""
    df = history.select(*columns(periods.names))
    order = KeyOrder.fit(df, periods.keys, [periods.start, periods.end])
    next_start = {NEXT_START: lead_value(periods.start)}
    if not order.has_heavy_ties:
        return order.scan(df, **next_start)
    # All but the last duplicate of a period are followed by the same period, so need no sorting.
    deduplicated = df.groupBy(*columns(periods.names)).agg(
        (F.count("*") - 1).alias("_spare")
    )
    duplicates = repeat_rows(deduplicated, "_spare").withColumn(
        NEXT_START, to_column(periods.start)
    )
    return order.scan(deduplicated.drop("_spare"), **next_start).unionByName(duplicates)


def with_issue(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Extend :func:`with_next_start` with an ``issue`` column: ``overlap``, ``gap`` or null."""
    end = to_column(periods.end)
    next_start = F.col(NEXT_START)
    is_gap = periods.is_gap(history, end, next_start)
    issue = F.when(end > next_start, "overlap").when(is_gap, "gap")
    return with_next_start(history, periods).withColumn("issue", issue)


def overlaps(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return the periods that end after the next one starts."""
    return (
        with_issue(history, periods).filter(F.col("issue") == "overlap").drop("issue")
    )


def gaps(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return the periods that are followed by a gap longer than the tolerance."""
    return with_issue(history, periods).filter(F.col("issue") == "gap").drop("issue")


def build_period_report(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Report overlaps and gaps in one pass, labelled by ``issue``, with dates as ``yyyy-MM-dd``."""
    issues = with_issue(history, periods).filter(F.col("issue").isNotNull())
    date_cols = {
        "period_start": periods.start,
        "period_end": periods.end,
        "next_start": NEXT_START,
    }
    dates = (
        column_to_date(issues, name).cast("string").alias(alias)
        for alias, name in date_cols.items()
    )
    return issues.select(*columns(periods.keys), "issue", *dates)


def count_issues_per_key(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return ``n_periods``, ``n_overlaps`` and ``n_gaps`` per key, including keys with no issues."""
    return (
        with_issue(history, periods)
        .groupBy(*columns(periods.keys))
        .agg(
            F.count("*").alias("n_periods"),
            F.count_if(F.col("issue") == "overlap").alias("n_overlaps"),
            F.count_if(F.col("issue") == "gap").alias("n_gaps"),
        )
    )


def period_defects(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return one row per period and ``defect`` that the gap and overlap audits do not detect."""
    period_rows = history.select(*columns(periods.names))
    start = to_column(periods.start)
    end = to_column(periods.end)
    has_key = all_not_null(periods.keys)
    open_rows = period_rows.filter(has_key & end.isNull())
    key_stats = period_rows.groupBy(*columns(periods.keys)).agg(
        F.max(start).alias("_last_start"), F.count_if(end.isNull()).alias("_open")
    )
    open_with_stats = salted_join(
        open_rows, key_stats, periods.keys, "inner", hot_keys(open_rows, periods.keys)
    )

    def label_defects(df: DataFrame, **defects: Column) -> DataFrame:
        labels = F.array(
            *(F.when(condition, name) for name, condition in defects.items())
        )
        exploded = df.select(*columns(periods.names), F.explode(labels).alias("defect"))
        return exploded.filter(F.col("defect").isNotNull())

    row_defects = label_defects(
        period_rows, no_key=~has_key, no_start=start.isNull(), reversed=end < start
    )
    open_period_defects = label_defects(
        open_with_stats,
        open_not_last=start < F.col("_last_start"),
        several_open=F.col("_open") > 1,
    )
    return row_defects.union(open_period_defects)


def count_overlaps(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Return each distinct period that overlaps other rows of its key, with the overlap count.

    Uses a sweep line to avoid generating pairs. The rows that overlap a period are those that start
    before it ends, minus those that have ended by the time it starts. Both are running counts over
    the start and end events.
    """
    start = to_column(periods.start)
    end = to_column(periods.end)
    valid_df = history.filter(periods.is_sound(allow_empty=False)).select(
        *columns(periods.names)
    )
    is_start = F.col("_opens")
    n_copies = F.col("n_copies")

    def explode_to_events(df: DataFrame) -> DataFrame:
        events = df.withColumn("_opens", F.explode(F.lit([True, False])))
        return events.withColumn("_at", F.when(is_start, start).otherwise(end))

    # Null ends sort last. At the same timestamp, end events sort before start events.
    event_order = [F.col("_at").isNull(), "_at", "_opens", start, end]
    order = KeyOrder.fit(explode_to_events(valid_df), periods.keys, event_order)
    deduplicated = order.group(valid_df, start, end).agg(F.count("*").alias("n_copies"))
    running_counts = order.scan(
        explode_to_events(deduplicated),
        _opened=running_sum(F.when(is_start, n_copies).otherwise(0)),
        _closed=running_sum(F.when(is_start, 0).otherwise(n_copies)),
    )
    overlap_count = (
        F.sum(F.when(is_start, -F.col("_closed")).otherwise(F.col("_opened"))) - 1
    )
    return (
        running_counts.groupBy(*columns(periods.names), n_copies)
        .agg(overlap_count.alias("n_overlapping"))
        .filter(F.col("n_overlapping") > 0)
    )


def find_double_bookings(
    df: DataFrame, periods: PeriodSpec, id_column: str, version: str
) -> DataFrame:
    """Return bookings that end after the key's next booking starts, with the next booking's id.

    Bookings are deduplicated to the latest ``version`` per id, so a re-sent booking never overlaps
    itself.
    """
    booking_cols = [id_column, *periods.names]
    bookings = df.filter(to_column(id_column).isNotNull()).select(
        *columns([*booking_cols, version])
    )
    latest = keep_greatest(bookings, [id_column], [version, periods.end, periods.start])
    is_complete = all_not_null(periods.names)
    order = KeyOrder.fit(
        bookings.filter(is_complete),
        periods.keys,
        [periods.start, periods.end, id_column],
    )
    lead_cols = {
        f"next_{id_column}": lead_value(id_column),
        NEXT_START: lead_value(periods.start),
    }
    with_next_booking = order.scan(
        latest.filter(is_complete).drop(version), **lead_cols
    )
    return with_next_booking.filter(to_column(periods.end) > F.col(NEXT_START))
