"""Member history queries: period merging, compaction, repair and point-in-time lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.balances import daily_membership
from tallydock.operators.period_rewrites import compact_periods, compute_coverage_spans
from tallydock.operators.temporal import as_of_join, find_uncovered_events
from tallydock.plans.repairs import repair_history
from tallydock.queries.periods import MEMBER_PERIODS
from tallydock.queries.shared_sql import IS_GAP, IS_OVERLAP
from tallydock.sources.bikeshare import read_source
from tallydock.sources.tables import Table, create_scratch_namespace

_SOUND_PERIODS = """(
    SELECT *, coalesce(end_dttm, 'infinity') AS until
    FROM dw_member_history WHERE dw_member_id IS NOT NULL AND start_dttm <= until
)"""

# Keep one period per member and start time, preferring the latest end, then the highest plan id.
_IS_PREFERRED = """
row_number() OVER (PARTITION BY dw_member_id, start_dttm
                   ORDER BY end_dttm DESC NULLS FIRST, dw_plan_id DESC NULLS LAST) = 1"""


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's periods into coverage spans, tolerating gaps of up to one day.

    Actual coverage gaps lie between ``span_end`` and ``next_span_start``. The period audit, by
    contrast, also reports gaps that are covered by a longer period.
    """
    return compute_coverage_spans(
        read_source(spark, data_dir, "dw_member_history"), MEMBER_PERIODS
    )


PERIOD_COVERAGE_SQL = f"""
WITH marked AS (
    SELECT *, start_dttm - INTERVAL 24 HOUR > max(until) OVER (
                  PARTITION BY dw_member_id ORDER BY start_dttm
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM {_SOUND_PERIODS}
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY dw_member_id ORDER BY start_dttm) AS span
    FROM marked
)
SELECT dw_member_id, min(start_dttm) AS span_start, nullif(max(until), 'infinity') AS span_end,
       count(*) AS n_periods,
       lead(min(start_dttm)) OVER (PARTITION BY dw_member_id ORDER BY span) AS next_span_start
FROM numbered GROUP BY dw_member_id, span
"""


def period_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by merging contiguous periods on the same plan.

    Periods are never merged across a gap or an overlap, so both remain visible after compaction.
    """
    history = read_source(spark, data_dir, "dw_member_history")
    return compact_periods(history, MEMBER_PERIODS, ["dw_plan_id"])


PERIOD_COMPACTION_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER member AS place,
           dw_plan_id IS NOT DISTINCT FROM lag(dw_plan_id) OVER member
           AND start_dttm >= lag(end_dttm) OVER member
           AND start_dttm <= lag(end_dttm) OVER member + INTERVAL 24 HOUR AS continues
    FROM (SELECT DISTINCT dw_member_id, dw_plan_id, start_dttm, end_dttm FROM {_SOUND_PERIODS})
    WINDOW member AS (PARTITION BY dw_member_id
                      ORDER BY start_dttm, end_dttm NULLS FIRST, dw_plan_id NULLS FIRST)
), numbered AS (
    SELECT *, count(if(continues, NULL, 1)) OVER (PARTITION BY dw_member_id ORDER BY place)
                  AS run_no
    FROM marked
)
SELECT dw_member_id, run_no, dw_plan_id, min(start_dttm) AS start_dttm,
       last(end_dttm ORDER BY place) AS end_dttm, count(*) AS n_periods
FROM numbered GROUP BY ALL
"""


def period_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gaps and overlaps in the history, then write and return the result.

    Each incorrect end time is set to the next period's start, with the change recorded in
    ``repair`` and ``old_end_dttm``. Rows that cannot be repaired are quarantined, and the stored
    table is audited again.
    """
    namespace = create_scratch_namespace(spark, "dwh")
    repaired_table = Table(spark, f"{namespace}.history")
    quarantine_table = Table(spark, f"{namespace}.history_set_aside")
    history = read_source(spark, data_dir, "dw_member_history")
    repair_history(
        history, MEMBER_PERIODS, ["dw_plan_id"], repaired_table, quarantine_table
    )
    return repaired_table.read().select(
        *MEMBER_PERIODS.names, "dw_plan_id", "old_end_dttm", "repair"
    )


PERIOD_REPAIR_SQL = f"""
WITH kept AS (
    SELECT *, lead(start_dttm) OVER (PARTITION BY dw_member_id ORDER BY start_dttm)
                  AS next_start_date
    FROM (SELECT * FROM {_SOUND_PERIODS} QUALIFY {_IS_PREFERRED})
), judged AS (
    SELECT *, CASE WHEN end_dttm IS NULL AND next_start_date IS NOT NULL THEN 'closed'
                   WHEN {IS_OVERLAP} THEN 'trimmed' WHEN {IS_GAP} THEN 'extended'
                   ELSE 'none' END AS repair
    FROM kept
)
SELECT dw_member_id, start_dttm, if(repair = 'none', end_dttm, next_start_date) AS end_dttm,
       dw_plan_id, judged.end_dttm AS old_end_dttm, repair
FROM judged
"""


def temporal_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that fall outside all of their member's validity periods.

    These charges still pass the integrity audit if the member exists. ``reason`` is
    ``no_history``, ``before_first``, ``in_gap`` or ``after_last``.
    """
    charges = read_source(spark, data_dir, "dw_charges")
    history = read_source(spark, data_dir, "dw_member_history")
    charge_events = charges.select("dw_charge_id", "dw_member_id", "charge_dttm")
    return find_uncovered_events(charge_events, "charge_dttm", history, MEMBER_PERIODS)


TEMPORAL_ORPHANS_SQL = f"""
WITH used AS (SELECT * FROM {_SOUND_PERIODS} WHERE start_dttm < until)
SELECT dw_charge_id, c.dw_member_id, charge_dttm,
       CASE WHEN first_start IS NULL THEN 'no_history'
            WHEN first_start > charge_dttm THEN 'before_first'
            WHEN last_start > charge_dttm THEN 'in_gap' ELSE 'after_last' END AS reason
FROM dw_charges c
LEFT JOIN (
    SELECT dw_member_id, min(start_dttm) AS first_start, max(start_dttm) AS last_start
    FROM used GROUP BY ALL
) USING (dw_member_id)
ANTI JOIN used
    ON used.dw_member_id = c.dw_member_id AND start_dttm <= charge_dttm AND charge_dttm < until
WHERE c.dw_member_id IS NOT NULL AND charge_dttm IS NOT NULL
"""


def charges_as_of_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per charge with the member's plan as of the charge time.

    Each charge is matched to the most recently started period. ``valid_from`` and
    ``valid_plan_id`` are null if there is no such period or it had already ended.
    """
    charge_columns = ["dw_charge_id", "dw_member_id", "charge_dttm", "amount_cents"]
    charges = read_source(spark, data_dir, "dw_charges").select(*charge_columns)
    history = read_source(spark, data_dir, "dw_member_history")
    return as_of_join(
        charges, "charge_dttm", history, MEMBER_PERIODS, ["dw_plan_id"]
    ).select(
        *charge_columns,
        F.col("valid.start_dttm").alias("valid_from"),
        F.col("valid.dw_plan_id").alias("valid_plan_id"),
    )


CHARGES_AS_OF_PLAN_SQL = f"""
SELECT dw_charge_id, c.dw_member_id, charge_dttm, amount_cents,
       if(end_dttm <= charge_dttm, NULL, start_dttm) AS valid_from,
       if(end_dttm <= charge_dttm, NULL, h.dw_plan_id) AS valid_plan_id
FROM dw_charges c
ASOF LEFT JOIN (SELECT * FROM dw_member_history QUALIFY {_IS_PREFERRED}) h
    ON c.dw_member_id = h.dw_member_id AND charge_dttm >= start_dttm
"""


def plan_membership_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2016, 1, 1),
    last: date = date(2018, 1, 22),
) -> DataFrame:
    """Write daily snapshots of each plan's member count, inflow and outflow as of midnight.

    A member counts only toward the plan of their latest period while it is active, so overlapping
    periods do not cause double counting. Returns the stored snapshots.
    """
    history = read_source(spark, data_dir, "dw_member_history")
    snapshot_table = Table(
        spark, f"{create_scratch_namespace(spark, 'dwh')}.plan_membership"
    )
    snapshot_table.replace(
        daily_membership(history, MEMBER_PERIODS, "dw_plan_id", first, last)
    )
    return snapshot_table.read()


PLAN_MEMBERSHIP_DAILY_SQL = """
WITH chosen AS (
    SELECT *, lead(start_dttm) OVER (
        PARTITION BY dw_member_id ORDER BY start_dttm, end_dttm NULLS LAST, dw_plan_id NULLS FIRST
    ) AS superseded
    FROM dw_member_history WHERE dw_member_id IS NOT NULL AND start_dttm IS NOT NULL
), present AS (
    SELECT dw_member_id, dw_plan_id, CAST(midnight AS DATE) AS day
    FROM chosen
    JOIN generate_series(TIMESTAMP '2015-12-31', TIMESTAMP '2018-01-22', INTERVAL 1 DAY) t(midnight)
        ON midnight >= start_dttm AND midnight < coalesce(superseded, 'infinity')
    WHERE midnight <= coalesce(end_dttm, 'infinity')
), compared AS (
    SELECT day + ago AS snapshot_date, dw_plan_id, min(ago) = 0 AS now, max(ago) = 1 AS before
    FROM present, (VALUES (0), (1)) t(ago) GROUP BY 1, 2, dw_member_id
)
SELECT snapshot_date, dw_plan_id, count(*) FILTER (now) AS members,
       count(*) FILTER (NOT before) AS members_in, count(*) FILTER (NOT now) AS members_out
FROM compared WHERE snapshot_date BETWEEN '2016-01-01' AND '2018-01-22' GROUP BY ALL
"""
