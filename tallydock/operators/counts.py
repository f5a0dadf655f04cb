"""Row-count checks. Failures are returned as rows, so a failed check never stops the others."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column
from tallydock.functions.dates import column_to_date
from tallydock.operators.extracts import extract_days
from tallydock.sources.literals import build_calendar

_BASELINE_DAYS = 7


def count_rows_per_day(
    df: DataFrame, time_column: str, run_dates: Sequence[date]
) -> DataFrame:
    """Return ``run_date, row_count`` for every run date, with 0 where ``df`` has no rows."""
    observed = extract_days(df, time_column, run_dates).select(
        column_to_date(df, time_column).alias("run_date"), F.lit(1).alias("row_count")
    )
    date_spine = build_calendar(df.sparkSession, run_dates).withColumn(
        "row_count", F.lit(0)
    )
    return (
        observed.union(date_spine)
        .groupBy("run_date")
        .agg(F.sum("row_count").alias("row_count"))
    )


def day_count_check(
    df: DataFrame, time_column: str, run_dates: Sequence[date]
) -> DataFrame:
    """Check that ``df`` has rows for each run date, returning ``run_date, row_count, passed``."""
    return count_rows_per_day(df, time_column, run_dates).withColumn(
        "passed", F.col("row_count") > 0
    )


def check_table_not_empty(df: DataFrame) -> DataFrame:
    """Check that ``df`` is not empty, returning one row of ``row_count, passed``."""
    return df.agg(F.count("*").alias("row_count")).withColumn(
        "passed", F.col("row_count") > 0
    )


def check_volume(
    df: DataFrame,
    time_column: str,
    run_dates: Sequence[date],
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each run date's row count with ``baseline``, the median of the previous seven days.

    ``verdict`` is ``empty`` if there are no rows, ``no_baseline`` unless all seven days are run dates,
    ``low`` below ``min_ratio`` times the baseline, ``high`` above ``max_ratio`` times it, or ``ok``.
    """
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    day_offset = F.col("ahead")
    prior_counts = F.sort_array(F.collect_list(F.when(day_offset > 0, row_count)))
    median = F.when(
        F.size(prior_counts) == _BASELINE_DAYS, F.get(prior_counts, _BASELINE_DAYS // 2)
    )
    verdict = (
        F.when(row_count == 0, "empty")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count < baseline * min_ratio, "low")
        .when(row_count > baseline * max_ratio, "high")
        .otherwise("ok")
    )
    return (
        count_rows_per_day(df, time_column, run_dates)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_DAYS))))
        .groupBy(F.date_add("run_date", day_offset).alias("run_date"))
        .agg(
            F.max(F.when(day_offset == 0, row_count)).alias("row_count"),
            median.alias("baseline"),
        )
        .filter(row_count.isNotNull())
        .withColumn("verdict", verdict)
    )


def find_reporting_issues(
    reports: DataFrame,
    reporter_column: str,
    date_column: str,
    value_column: str,
    run_dates: Sequence[date],
) -> DataFrame:
    """Find the run dates for which a reporter has not submitted exactly one value.

    ``issue`` is ``missing`` for an unreported date after the reporter's first report, ``no_figure``
    if all values are null, ``conflicting`` if they differ, or else ``repeated``. Reports with a null
    reporter are ``no_reporter``. The result for a date does not depend on the other run dates.
    """
    reporter = to_column(reporter_column)
    day = to_column(date_column)
    n_reports = F.col("n_reports")
    first_date, last_date = (
        F.lit(fn(run_dates, default=None)).cast("date") for fn in (min, max)
    )
    daily_reports = (
        reports.filter(day <= last_date)
        # Earlier reports only show that the reporter exists, so collapse them into a single day.
        .withColumn(date_column, F.greatest(day, F.date_sub(first_date, 1)))
        .groupBy(reporter, day)
        .agg(
            F.count("*").alias("n_reports"),
            F.min(to_column(value_column)).alias("lowest"),
            F.max(to_column(value_column)).alias("highest"),
        )
    )
    # A reporter has one row per date here, and each row also covers the gap until the next report.
    next_report_date = F.lead(day).over(Window.partitionBy(reporter).orderBy(day))
    gap_end = F.when(reporter.isNull(), day).otherwise(
        F.coalesce(F.date_sub(next_report_date, 1), last_date)
    )
    has_report = F.col("_day") == day
    issue = (
        F.when(reporter.isNull(), "no_reporter")
        .when(n_reports == 0, "missing")
        .when(F.col("lowest").isNull(), "no_figure")
        .when(F.col("lowest") != F.col("highest"), "conflicting")
        .when(n_reports > 1, "repeated")
    )
    all_days = (
        daily_reports.withColumn("_until", gap_end)
        .withColumn("_day", F.explode(F.sequence(day, "_until")))
        .select(
            reporter,
            F.col("_day").alias(date_column),
            F.when(has_report, n_reports).otherwise(0).alias("n_reports"),
            *(
                F.when(has_report, F.col(name)).alias(name)
                for name in ("lowest", "highest")
            ),
        )
    )
    classified = extract_days(all_days, date_column, run_dates).withColumn(
        "issue", issue
    )
    return classified.filter(F.col("issue").isNotNull())
