"""Audits of validity periods: gaps, overlaps and invalid bounds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import periods
from tallydock.operators.periods import PeriodSpec
from tallydock.plans.audits import Audit, AuditRequest, run_audit
from tallydock.queries.shared_sql import DATED_TRIPS, IS_GAP, IS_OVERLAP, NEXT_STARTS
from tallydock.sources.bikeshare import discover_source, read_source

MEMBER_PERIODS = PeriodSpec(["dw_member_id"])


def next_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validity period with the start of the member's next period, or null if none."""
    history = read_source(spark, data_dir, "dw_member_history")
    return periods.with_next_start(history, MEMBER_PERIODS)


NEXT_START_SQL = f"SELECT * FROM {NEXT_STARTS}"


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that overlap the next period for the same member and card."""
    history = read_source(spark, data_dir, "dw_member_history")
    return periods.overlaps(history, PeriodSpec(["dw_member_id", "dw_card_id"]))


PERIOD_OVERLAPS_SQL = f"""
SELECT dw_member_id, dw_card_id, start_dttm, end_dttm,
       lead(start_dttm) OVER (PARTITION BY dw_member_id, dw_card_id
                              ORDER BY start_dttm NULLS FIRST, end_dttm NULLS FIRST)
           AS next_start_date
FROM dw_member_history QUALIFY {IS_OVERLAP}
"""


def period_gaps(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find periods where the gap to the member's next period exceeds ``tolerance``."""
    history = read_source(spark, data_dir, "dw_member_history")
    return periods.gaps(history, PeriodSpec(["dw_member_id"], tolerance=tolerance))


PERIOD_GAPS_SQL = f"SELECT * FROM {NEXT_STARTS} WHERE {IS_GAP}"


def period_report(
    spark: SparkSession,
    data_dir: str,
    table: str = "dw_member_history",
    keys: Sequence[str] = ("dw_member_id",),
) -> DataFrame:
    """Run the period audit, reporting overlaps and gaps between each key's consecutive periods.

    Each finding shows the earlier period and the next start as dates. Overlap and gap counts are
    logged.
    """
    request = AuditRequest(Audit.PERIODS, table, keys)
    return run_audit(request, partial(discover_source, spark, data_dir)).findings


PERIOD_REPORT_SQL = f"""
SELECT dw_member_id, if({IS_OVERLAP}, 'overlap', 'gap') AS issue,
       strftime(start_dttm, '%Y-%m-%d') AS period_start,
       strftime(end_dttm, '%Y-%m-%d') AS period_end,
       strftime(next_start_date, '%Y-%m-%d') AS next_start
FROM {NEXT_STARTS} WHERE {IS_OVERLAP} OR {IS_GAP}
"""


def period_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid periods that the gap and overlap checks do not detect.

    A row is reported once for each ``defect``: ``no_key``, ``no_start``, ``reversed``,
    ``open_not_last`` or ``several_open``.
    """
    return periods.period_defects(
        read_source(spark, data_dir, "dw_member_history"), MEMBER_PERIODS
    )


PERIOD_DEFECTS_SQL = """
WITH in_context AS (
    SELECT *, dw_member_id IS NOT NULL AND end_dttm IS NULL AS is_open,
           max(start_dttm) OVER member AS last_start,
           count(*) FILTER (end_dttm IS NULL) OVER member AS open_rows
    FROM dw_member_history WINDOW member AS (PARTITION BY dw_member_id)
)
SELECT * FROM (
    SELECT dw_member_id, start_dttm, end_dttm,
           unnest([if(dw_member_id IS NULL, 'no_key', NULL),
                   if(start_dttm IS NULL, 'no_start', NULL),
                   if(end_dttm < start_dttm, 'reversed', NULL),
                   if(is_open AND start_dttm < last_start, 'open_not_last', NULL),
                   if(is_open AND open_rows > 1, 'several_open', NULL)]) AS defect
    FROM in_context
) WHERE defect IS NOT NULL
"""


def period_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each overlapping period, count how many of the member's other periods it overlaps.

    This complements the period audit, which reports a long period once however many it overlaps.
    """
    return periods.count_overlaps(
        read_source(spark, data_dir, "dw_member_history"), MEMBER_PERIODS
    )


PERIOD_OVERLAP_COUNTS_SQL = """
WITH used AS (
    SELECT dw_member_id, start_dttm, end_dttm, coalesce(end_dttm, 'infinity') AS until,
           count(*) AS n_copies
    FROM dw_member_history WHERE start_dttm < until GROUP BY ALL
)
SELECT a.dw_member_id, a.start_dttm, a.end_dttm, a.n_copies,
       CAST(sum(b.n_copies) - 1 AS BIGINT) AS n_overlapping
FROM used a JOIN used b
    ON a.dw_member_id = b.dw_member_id AND a.start_dttm < b.until AND b.start_dttm < a.until
GROUP BY ALL HAVING n_overlapping > 0
"""


def bike_trip_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that end after the same bike's next trip starts.

    Only the latest version of each trip is used, so corrections do not count as separate trips.
    """
    return periods.find_double_bookings(
        read_source(spark, data_dir, "trips"),
        PeriodSpec(["bike_id"], "start_date", "end_date"),
        id_column="trip_id",
        version="loaded_at",
    )


BIKE_TRIP_OVERLAPS_SQL = f"""
WITH latest AS (
    SELECT * FROM {DATED_TRIPS} WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY loaded_at DESC, end_date DESC, start_date DESC, bike_id DESC
    ) = 1
)
SELECT trip_id, bike_id, start_date, end_date, lead(trip_id) OVER bike AS next_trip_id,
       lead(start_date) OVER bike AS next_start_date
FROM latest WHERE bike_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
WINDOW bike AS (PARTITION BY bike_id ORDER BY start_date, end_date, trip_id)
QUALIFY end_date > next_start_date
"""
