"""Completion signals that tell downstream daily jobs which run dates are ready to read."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from tallydock.functions.dates import (
    add_interval,
    falls_on_dates,
    scheduled_run_timestamp,
)
from tallydock.functions.records import strict_cast
from tallydock.sources.tables import Table

# Maximum delay between a run's scheduled start and its upstream signal.
SIGNAL_TIMEOUT = timedelta(days=7)

LOAD_SIGNAL_FOLDER = "signals/warehouse_load"


@dataclass(frozen=True)
class SignalTable:
    """A table partitioned by run date, with one row for each date a job has completed."""

    spark: SparkSession
    name: str

    @property
    def table(self) -> Table:
        """The underlying table: ``run_date``, ``signalled_at`` and any job-specific columns."""
        return Table(self.spark, self.name, ("run_date",)).unshuffled()

    def dates(self) -> set[date]:
        """Return the signalled run dates."""
        return {date.fromisoformat(value) for value in self.table.partitions()}

    def recorded(self, expr: Column) -> dict[date, object]:
        """Evaluate ``expr`` for each signal and return the results keyed by run date."""
        return (
            dict(self.table.read().select("run_date", expr).collect())
            if self.dates()
            else {}
        )

    def stream(self) -> DataFrame:
        """Stream ``signalled_at`` for each new signal. Some may be deleted before processing."""
        reader = self.spark.readStream.schema("signalled_at timestamp")
        reader = reader.options(ignoreMissingFiles=True, recursiveFileLookup=True)
        return reader.parquet(self.table.location())

    def send(self, runs_df: DataFrame) -> None:
        """Mark each row's ``run_date`` as complete. Call this after the date's data is written."""
        self.table.replace_partitions(
            runs_df.withColumn("signalled_at", F.current_timestamp())
        )

    def withdraw(self, run_dates: Iterable[date]) -> None:
        """Delete the signals for ``run_dates``. Call this before their data is rewritten."""
        self.table.drop_partitions(run_dates)


def parse_logged_signals(
    log_df: DataFrame, folder: str = LOAD_SIGNAL_FOLDER
) -> DataFrame:
    """Extract signals from a batch or streaming write log of ``object_name, written_at``.

    A signal's object name must be exactly ``<folder>/YYYYMMDD/_SUCCESS`` with a valid date. Returns
    ``run_date, written_at``.
    """
    pattern = rf"\A{re.escape(folder)}/([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})/_SUCCESS\z"
    run_date = strict_cast(
        F.regexp_replace("object_name", pattern, "$1-$2-$3"), DateType()
    )
    return (
        log_df.filter(F.col("object_name").rlike(pattern))
        .select(run_date.alias("run_date"), "written_at")
        .filter(F.col("run_date").isNotNull())
    )


def get_dates_signalled_in_time(
    signals_df: DataFrame,
    run_dates: Iterable[date],
    timeout: timedelta = SIGNAL_TIMEOUT,
) -> set[date]:
    """Return the ``run_dates`` signalled no later than ``timeout`` after their scheduled start."""
    deadline = add_interval(
        scheduled_run_timestamp(F.col("run_date")), TimestampType(), timeout
    )
    requested_df = signals_df.filter(falls_on_dates(signals_df, "run_date", run_dates))
    on_time_df = requested_df.filter(F.col("written_at") <= deadline)
    return {row.run_date for row in on_time_df.select("run_date").distinct().collect()}
