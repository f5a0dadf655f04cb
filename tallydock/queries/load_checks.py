"""Data quality checks for loads: presence, completeness and validity for the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.text import null_if_empty
from tallydock.operators import counts, dimensions
from tallydock.operators.duplicates import reconcile
from tallydock.operators.extracts import extract_days
from tallydock.operators.facts import daily_fact
from tallydock.operators.integrity import find_missing_ranges
from tallydock.operators.records import parse_valid_records
from tallydock.plans.screening import validate_and_quarantine, build_trip_rules
from tallydock.queries import star
from tallydock.queries.schedule import BUSINESS_DAYS, LANDED_DAYS
from tallydock.queries.shared_sql import (
    BUSINESS_CALENDAR,
    DATED_TRIPS,
    DIMENSION,
    FACT,
    VALIDATED_LINES,
    RECORD_FIELDS,
)
from tallydock.sources.bikeshare import TRIP_RECORD, read_source
from tallydock.sources.schemas import conform_to_schema
from tallydock.sources.tables import Table, create_scratch_namespace


def day_count_check(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Check that the daily fact table has rows for each run date and report the row counts."""
    trips = extract_days(read_source(spark, data_dir, "trips"), "start_date", run_dates)
    return counts.day_count_check(daily_fact(trips), "trip_date", run_dates)


DAY_COUNT_CHECK_SQL = f"""
SELECT run_date, count(trip_date) AS row_count, row_count > 0 AS passed
FROM {BUSINESS_CALENDAR} LEFT JOIN {FACT} ON trip_date = run_date GROUP BY run_date
"""


def table_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the station dimension is not empty and report its row count."""
    return counts.check_table_not_empty(star.dimension_join(spark, data_dir))


TABLE_COUNT_CHECK_SQL = (
    f"SELECT count(*) AS row_count, row_count > 0 AS passed FROM {DIMENSION}"
)


def daily_volume_check(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Compare each run date's trip count with the median of the preceding week.

    A partial or duplicate load still has rows, so it passes ``day_count_check``. This check flags
    it as ``low`` or ``high``.
    """
    return counts.check_volume(
        read_source(spark, data_dir, "trips"), "start_date", run_dates
    )


DAILY_VOLUME_CHECK_SQL = f"""
WITH counted AS (
    SELECT run_date, count(trip_date) AS row_count
    FROM {BUSINESS_CALENDAR} LEFT JOIN {DATED_TRIPS} ON trip_date = run_date GROUP BY run_date
), compared AS (
    SELECT *, if(count(*) OVER week = 7, quantile_disc(row_count, 0.5) OVER week, NULL) AS baseline
    FROM counted WINDOW week AS (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN baseline IS NULL THEN 'no_baseline'
               WHEN row_count < 0.5 * baseline THEN 'low'
               WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'ok' END AS verdict
FROM compared
"""


def fleet_report_audit(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = BUSINESS_DAYS
) -> DataFrame:
    """Find the dates for which a fleet did not report exactly one trip count.

    The mart publishes reports as-is, so ``missing``, ``repeated``, ``conflicting``, ``no_figure``
    and ``no_reporter`` issues would reach downstream consumers. Each fleet is expected to report
    daily, starting from its first report.
    """
    reports = read_source(spark, data_dir, "bike_trips_daily")
    return counts.find_reporting_issues(
        reports, "fleet_code", "trip_date", "number_of_trips_daily", run_dates
    )


FLEET_REPORT_AUDIT_SQL = f"""
WITH expected AS (
    SELECT fleet_code AS fleet, run_date
    FROM (SELECT fleet_code, min(trip_date) AS since FROM bike_trips_daily GROUP BY 1)
    JOIN {BUSINESS_CALENDAR} ON run_date >= since
)
SELECT fleet AS fleet_code, run_date AS trip_date, count(reports.trip_date) AS n_reports,
       min(number_of_trips_daily) AS lowest, max(number_of_trips_daily) AS highest,
       CASE WHEN fleet IS NULL THEN if(n_reports > 0, 'no_reporter', NULL)
            WHEN n_reports = 0 THEN 'missing' WHEN lowest IS NULL THEN 'no_figure'
            WHEN lowest < highest THEN 'conflicting' WHEN n_reports > 1 THEN 'repeated' END AS issue
FROM expected LEFT JOIN bike_trips_daily reports
    ON reports.fleet_code IS NOT DISTINCT FROM fleet AND reports.trip_date = run_date
GROUP BY fleet, run_date HAVING issue IS NOT NULL
"""


def landing_reconcile(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = LANDED_DAYS
) -> DataFrame:
    """Reconcile the source with its landed shards and return trips whose row counts differ.

    ``landed_rows`` is 0 for a missing trip and exceeds ``source_rows`` for a duplicated one. A
    modified trip appears twice, once for each side. Invalid lines are excluded.
    """
    trips = extract_days(read_source(spark, data_dir, "trips"), "start_date", run_dates)
    # The shards do not distinguish empty strings from nulls, so normalize the source to match.
    normalized_columns = {
        name: null_if_empty(F.col(name))
        for name in ("start_station_id", "start_station_name")
    }
    landed_trips = parse_valid_records(
        read_source(spark, data_dir, "trip_lines"), TRIP_RECORD
    )
    return reconcile(
        conform_to_schema(trips, TRIP_RECORD).withColumns(normalized_columns),
        landed_trips,
    )


LANDING_RECONCILE_SQL = f"""
SELECT {RECORD_FIELDS}, count(*) FILTER (is_source) AS source_rows,
       count(*) FILTER (NOT is_source) AS landed_rows
FROM (
    SELECT {RECORD_FIELDS}, false AS is_source FROM {VALIDATED_LINES} WHERE verdict = 'loaded'
    UNION ALL
    SELECT trip_id, start_date, nullif(start_station_id, ''), nullif(start_station_name, ''),
           duration_sec, true
    FROM {DATED_TRIPS} WHERE trip_date BETWEEN '2018-01-01' AND '2018-01-07'
) GROUP BY ALL HAVING source_rows <> landed_rows
"""


def trip_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trip ids.

    Trip ids are sequential, so gaps reveal missing records without a source to reconcile against.
    """
    return find_missing_ranges(read_source(spark, data_dir, "trips"), "trip_id")


TRIP_ID_GAPS_SQL = """
SELECT trip_id + 1 AS first_missing, successor - 1 AS last_missing
FROM (SELECT trip_id, lead(trip_id) OVER (ORDER BY trip_id) AS successor FROM trips)
WHERE successor - 1 > trip_id
"""


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips that are valid for the fact table; quarantine and return the rest.

    A valid trip has an id, a start time, a positive duration and a known station. ``failed_rules``
    lists every rule the trip violates.
    """
    namespace = create_scratch_namespace(spark, "raw")
    quarantine_table = Table(spark, f"{namespace}.rejected_trips")
    rules = build_trip_rules(read_source(spark, data_dir, "stations"))
    validate_and_quarantine(
        read_source(spark, data_dir, "trips"),
        rules,
        Table(spark, f"{namespace}.trips"),
        quarantine_table,
    )
    return quarantine_table.read().select(
        "trip_id", "start_date", "start_station_id", "duration_sec", "failed_rules"
    )


TRIP_VALIDATION_SQL = f"""
SELECT trip_id, start_date, start_station_id, duration_sec,
       concat_ws(',', if(trip_id IS NULL, 'no_trip_id', NULL),
                 if(start_date IS NULL, 'no_start_date', NULL),
                 if(duration_sec > 0, NULL, 'bad_duration'),
                 if(station_id IS NULL, 'unknown_station', NULL)) AS failed_rules
FROM {DATED_TRIPS}
LEFT JOIN (SELECT DISTINCT station_id FROM stations) ON station_id = start_station_id
WHERE failed_rules <> ''
"""


def dimension_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find start stations that do not have exactly one row in the station dimension.

    Joining trips to the dimension would drop or fan out their ``trip_rows``. ``reason`` is
    ``unknown_station``, ``no_region`` or ``multiplied``.
    """
    trips, stations = (
        read_source(spark, data_dir, name) for name in ("trips", "stations")
    )
    return dimensions.find_dimension_join_issues(
        trips, stations, star.dimension_join(spark, data_dir)
    )


DIMENSION_LOSS_AUDIT_SQL = f"""
SELECT start_station_id,
       CASE WHEN dim_rows > 1 THEN 'multiplied'
            WHEN start_station_id IN (SELECT station_id FROM stations) THEN 'no_region'
            ELSE 'unknown_station' END AS reason,
       dim_rows, trip_rows
FROM (
    SELECT start_station_id, count(*) AS trip_rows,
           (SELECT count(*) FROM {DIMENSION} WHERE station_id = start_station_id) AS dim_rows
    FROM trips WHERE start_station_id IS NOT NULL GROUP BY start_station_id
) WHERE dim_rows <> 1
"""


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with conflicting names across their trips.

    ``usual_name`` is the most common spelling, and ``other_rows`` counts trips that use another.
    """
    trips = read_source(spark, data_dir, "trips")
    return dimensions.find_name_conflicts(
        trips, "start_station_id", "start_station_name"
    )


STATION_NAME_CONFLICTS_SQL = """
SELECT start_station_id, count(*) AS n_names,
       first(start_station_name ORDER BY n DESC, start_station_name) AS usual_name,
       max(n) AS usual_rows, CAST(sum(n) - max(n) AS BIGINT) AS other_rows
FROM (SELECT start_station_id, start_station_name, count(*) AS n FROM trips GROUP BY ALL)
WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY ALL HAVING n_names > 1
"""
