"""Referential integrity queries and the entry point for all three audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import integrity
from tallydock.plans.audits import (
    Audit,
    AuditRequest,
    run_audit,
    run_audits,
    summarize_results,
)
from tallydock.plans.screening import ForeignKey, validate_and_quarantine
from tallydock.queries.shared_sql import IS_GAP, IS_OVERLAP, NEXT_STARTS
from tallydock.sources.bikeshare import discover_source, read_source
from tallydock.sources.tables import Table, create_scratch_namespace

WAREHOUSE_TABLES = ("dw_charges", "dw_members", "dw_member_history")

# The fourth request uses a field that is not a warehouse key; the fifth uses an unknown audit type.
AUDIT_REQUESTS = (
    AuditRequest(1, "dw_members", ["dw_member_id"]),
    AuditRequest(1, "trip_lines", ["file_path", "line_no"]),
    AuditRequest(2, "dw_member_history", ["dw_member_id"], "dw_members"),
    AuditRequest(2, "dw_charges", ["batch_id"], "dw_member_history"),
    AuditRequest(4, "dw_members", ["dw_member_id"]),
    AuditRequest(3, "dw_member_history", ["dw_member_id"]),
)

# Row counts by table, key column and value for the keys shared between warehouse tables.
_KEY_VALUES = """(
    SELECT table_name, key_column, value, count(*) AS n FROM (
        SELECT 'dw_charges' AS table_name, key_column, value FROM dw_charges
        UNPIVOT INCLUDE NULLS (value FOR key_column IN (dw_member_id, dw_card_id, dw_plan_id))
        UNION ALL SELECT 'dw_member_history', key_column, value FROM dw_member_history
        UNPIVOT INCLUDE NULLS (value FOR key_column IN (dw_member_id, dw_card_id, dw_plan_id))
        UNION ALL SELECT 'dw_members', 'dw_member_id', dw_member_id FROM dw_members
    ) GROUP BY ALL
)"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member ids that are referenced by charges but missing from the members table.

    ``n`` is the number of affected charges. Null ids are not reported as orphans.
    """
    charges, members = (
        read_source(spark, data_dir, name) for name in ("dw_charges", "dw_members")
    )
    return integrity.orphan_keys(charges, members, "dw_member_id")


ORPHAN_KEYS_SQL = """
SELECT dw_member_id, count(*) AS n FROM dw_charges ANTI JOIN dw_members USING (dw_member_id)
WHERE dw_member_id IS NOT NULL GROUP BY ALL
"""


def key_audit(
    spark: SparkSession,
    data_dir: str,
    main: str = "dw_charges",
    check: str = "dw_member_history",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run the integrity audit and return orphan values for each warehouse key two tables share.

    Checks the columns named ``dw...id`` in both tables, restricted to ``keys`` if given. The
    verdict is logged.
    """
    request = AuditRequest(Audit.INTEGRITY, main, keys, check)
    return run_audit(request, partial(discover_source, spark, data_dir)).findings


KEY_AUDIT_SQL = f"""
WITH counted AS {_KEY_VALUES}
SELECT key_column, CAST(value AS VARCHAR) AS key_value, n FROM counted
ANTI JOIN (FROM counted WHERE table_name = 'dw_member_history') USING (key_column, value)
WHERE table_name = 'dw_charges' AND value IS NOT NULL
"""


def catalog_key_coverage(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Summarize referential integrity, with one row per main table, check table and shared key.

    Each row counts the main table's distinct keys, orphan keys (those missing from the check
    table), rows with an orphan key and rows with a null key.
    """
    return integrity.compute_key_coverage(
        {name: discover_source(spark, data_dir, name) for name in tables}
    )


CATALOG_KEY_COVERAGE_SQL = f"""
WITH counted AS {_KEY_VALUES}, keys AS (
    SELECT * FROM unnest(['dw_charges', 'dw_member_history']) t(table_name),
                  unnest(['dw_member_id', 'dw_card_id', 'dw_plan_id']) k(key_column)
    UNION ALL SELECT 'dw_members', 'dw_member_id'
)
SELECT a.table_name AS main_table, b.table_name AS check_table, a.key_column,
       count(m.value) AS main_keys, count(m.value) FILTER (c.n IS NULL) AS orphan_keys,
       CAST(sum(if(m.value IS NOT NULL AND c.n IS NULL, m.n, 0)) AS BIGINT) AS orphan_rows,
       CAST(coalesce(sum(m.n) FILTER (m.value IS NULL), 0) AS BIGINT) AS null_rows
FROM keys a JOIN keys b ON a.key_column = b.key_column AND a.table_name <> b.table_name
LEFT JOIN counted m ON m.table_name = a.table_name AND m.key_column = a.key_column
LEFT JOIN counted c
    ON c.table_name = b.table_name AND c.key_column = a.key_column AND c.value = m.value
GROUP BY ALL
"""


def orphan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write charges with valid member, card, plan and trip keys; quarantine and return the rest.

    ``broken_keys`` lists the foreign keys with no matching parent row. Null keys are allowed.
    """
    parent_tables = {
        "dw_member_id": "dw_members",
        "dw_card_id": "dw_member_history",
        "dw_plan_id": "dw_member_history",
        "trip_id": "trips",
    }
    read_table = partial(read_source, spark, data_dir)
    rules = {
        key: ForeignKey(key, read_table(parent))
        for key, parent in parent_tables.items()
    }
    namespace = create_scratch_namespace(spark, "dwh")
    target_table = Table(spark, f"{namespace}.charges")
    quarantine_table = Table(spark, f"{namespace}.orphaned_charges")
    validate_and_quarantine(
        read_table("dw_charges"),
        rules,
        target_table,
        quarantine_table,
        reasons="broken_keys",
    )
    return quarantine_table.read().select("dw_charge_id", *parent_tables, "broken_keys")


ORPHAN_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT dw_charge_id, dw_member_id, dw_card_id, dw_plan_id, trip_id, concat_ws(',',
        if(dw_member_id IS NULL OR dw_member_id IN (SELECT dw_member_id FROM dw_members),
           NULL, 'dw_member_id'),
        if(dw_card_id IS NULL OR dw_card_id IN (SELECT dw_card_id FROM dw_member_history),
           NULL, 'dw_card_id'),
        if(dw_plan_id IS NULL OR dw_plan_id IN (SELECT dw_plan_id FROM dw_member_history),
           NULL, 'dw_plan_id'),
        if(trip_id IS NULL OR trip_id IN (SELECT trip_id FROM trips), NULL, 'trip_id')
    ) AS broken_keys
    FROM dw_charges
) WHERE broken_keys <> ''
"""


def audit_run(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[AuditRequest] = AUDIT_REQUESTS,
    namespace: str | None = None,
) -> DataFrame:
    """Run the audit requests and return the verdict and number of findings for each.

    A request that has an unknown audit type or is invalid for its tables is marked ``refused``,
    and the others still run. Findings are written to ``<namespace>.request_<number>``.
    """
    namespace = namespace or create_scratch_namespace(spark, "audit")
    results = run_audits(
        spark, requests, partial(discover_source, spark, data_dir), namespace
    )
    return summarize_results(spark, results)


AUDIT_RUN_SQL = f"""
SELECT request_no,
       CASE WHEN findings = 0 THEN 'clean' WHEN findings > 0 THEN 'issues' ELSE 'refused' END
           AS verdict,
       findings
FROM (
    SELECT 1 AS request_no, count(*) AS findings
    FROM (SELECT 1 FROM dw_members GROUP BY dw_member_id HAVING count(*) > 1)
    UNION ALL SELECT 2, count(*)
    FROM (SELECT 1 FROM trip_lines GROUP BY file_path, line_no HAVING count(*) > 1)
    UNION ALL SELECT 3, count(DISTINCT dw_member_id)
    FROM dw_member_history ANTI JOIN dw_members USING (dw_member_id)
    UNION ALL VALUES (4, NULL), (5, NULL)
    UNION ALL SELECT 6, count(*) FROM {NEXT_STARTS} WHERE {IS_OVERLAP} OR {IS_GAP}
)
"""
