"""Queries for duplicate detection, deduplication and member identity resolution."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.columns import Field
from tallydock.functions.text import extract_digits, normalize_text, null_if_empty
from tallydock.operators import duplicates, identity
from tallydock.plans.audits import Audit, AuditRequest, run_audit
from tallydock.plans.repairs import consolidate_accounts, deduplicate_table
from tallydock.queries.shared_sql import DATED_TRIPS
from tallydock.sources.bikeshare import discover_source, read_source
from tallydock.sources.day_tables import day_table, with_partition_date
from tallydock.sources.tables import Table, create_scratch_namespace


def duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    table: str = "trips",
    fields: Sequence[Field] = ("trip_id",),
) -> DataFrame:
    """Run the duplicate audit and return the values of ``fields`` that occur in multiple rows.

    Nulls compare as equal. The verdict is logged, and the result is empty if there are no
    duplicates.
    """
    request = AuditRequest(Audit.DUPLICATES, table, fields)
    return run_audit(request, partial(discover_source, spark, data_dir)).findings


DUPLICATE_KEYS_SQL = "SELECT trip_id FROM trips GROUP BY trip_id HAVING count(*) > 1"


def duplicate_keys_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (name, birth date) keys in members, ignoring case and surrounding spaces.

    ``n_members`` distinguishes duplicate rows of one account from multiple accounts of one person.
    """
    return duplicates.aggregate_duplicate_groups(
        read_source(spark, data_dir, "dw_members"),
        [normalize_text(F.col("full_name")).alias("name_key"), "birth_date"],
        F.count_distinct("dw_member_id").alias("n_members"),
    )


DUPLICATE_KEYS_FOLDED_SQL = """
SELECT lower(trim(full_name, ' ')) AS name_key, birth_date, count(*) AS n_rows,
       count(DISTINCT dw_member_id) AS n_members
FROM dw_members GROUP BY ALL HAVING n_rows > 1
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version count and conflicting columns for each duplicate charge id.

    Rows with a single version are exact duplicates and can be safely deduplicated. Otherwise,
    ``differing_columns`` lists the columns that need manual resolution.
    """
    charges = read_source(spark, data_dir, "dw_charges")
    return duplicates.find_duplicate_conflicts(charges, ["dw_charge_id"])


DUPLICATE_CONFLICTS_SQL = """
SELECT dw_charge_id, count(*) AS n_rows, count(DISTINCT c) AS n_versions,
       concat_ws(',', if(count(DISTINCT [dw_member_id]) > 1, 'dw_member_id', NULL),
                 if(count(DISTINCT [dw_card_id]) > 1, 'dw_card_id', NULL),
                 if(count(DISTINCT [dw_plan_id]) > 1, 'dw_plan_id', NULL),
                 if(count(DISTINCT [trip_id]) > 1, 'trip_id', NULL),
                 if(count(DISTINCT [charge_dttm]) > 1, 'charge_dttm', NULL),
                 if(count(DISTINCT [amount_cents]) > 1, 'amount_cents', NULL),
                 if(count(DISTINCT [dw_source]) > 1, 'dw_source', NULL),
                 if(count(DISTINCT [batch_id]) > 1, 'batch_id', NULL)) AS differing_columns
FROM dw_charges c WHERE dw_charge_id IS NOT NULL GROUP BY dw_charge_id HAVING n_rows > 1
"""


def duplicate_row_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw trips by day, then remove from that table the rows delivered more than once.

    Rows that differ only in ``loaded_at`` are copies, and the earliest stays. The result counts
    each day's rows before and after.
    """
    raw_table = day_table(spark, f"{create_scratch_namespace(spark, 'raw')}.trips")
    raw_table.salted().append(
        with_partition_date(read_source(spark, data_dir, "trips"), "start_date")
    )
    return deduplicate_table(raw_table, "loaded_at")


DUPLICATE_ROW_CLEANUP_SQL = f"""
SELECT trip_date AS partition_date, CAST(sum(copies) AS BIGINT) AS rows_before,
       count(*) AS rows_after, max(first_loaded_at) AS last_loaded_at
FROM (
    SELECT * EXCLUDE (loaded_at), count(*) AS copies, min(loaded_at) AS first_loaded_at
    FROM {DATED_TRIPS} GROUP BY ALL
) GROUP BY ALL
"""


def near_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account pairs with the same birth date and names within an edit distance of 1.

    Case and surrounding spaces are ignored. ``distance`` is 0 for equal names and 1 for a typo.
    """
    members = read_source(spark, data_dir, "dw_members")
    normalized_name = normalize_text(F.col("full_name"))
    pairs = identity.find_near_duplicates(
        members, "dw_member_id", normalized_name, "birth_date"
    )
    return pairs.toDF("left_member_id", "right_member_id", "distance")


# DuckDB's built-in edit distance counts bytes, so compare the prefix and suffix around each
# character position instead.
NEAR_DUPLICATE_MEMBERS_SQL = """
WITH named AS (
    SELECT DISTINCT dw_member_id AS id, birth_date, lower(trim(full_name, ' ')) AS name
    FROM dw_members WHERE name <> ''
), pairs AS (
    SELECT a.id AS left_member_id, b.id AS right_member_id, a.name AS x, b.name AS y,
           greatest(length(x), length(y)) AS n
    FROM named a JOIN named b
        ON a.birth_date = b.birth_date AND a.id < b.id AND abs(length(a.name) - length(b.name)) < 2
)
SELECT left_member_id, right_member_id, min(if(x = y, 0, 1)) AS distance
FROM (SELECT *, unnest(range(n)) AS i FROM pairs)
WHERE left(x, i) = left(y, i) AND right(x, n - i - 1) = right(y, n - i - 1) GROUP BY ALL
"""


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into connected components by shared email or phone number.

    Links are transitive. The cluster id is the lowest account id in the cluster, and an unlinked
    account forms a singleton cluster.
    """
    contact_keys = [
        null_if_empty(normalize_text(F.col("email"))),
        null_if_empty(extract_digits(F.col("phone"))),
    ]
    members = read_source(spark, data_dir, "dw_members")
    return identity.cluster_by_contacts(members, "dw_member_id", contact_keys)


DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE accounts AS (SELECT * FROM dw_members WHERE dw_member_id IS NOT NULL),
contacts AS (
    SELECT dw_member_id AS id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM accounts
    UNION SELECT dw_member_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM accounts
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, value) AS hub FROM contacts WHERE value <> ''
), links AS (SELECT id, hub AS other FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, other) AS (
    SELECT dw_member_id, dw_member_id FROM accounts
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id AS dw_member_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached GROUP BY id
"""


def merged_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's merge chain to the surviving account.

    ``outcome`` is ``resolved``, ``dangling`` if the chain leads to an unknown id, or ``cycle`` if
    it never terminates. ``hops`` is the number of merges followed.
    """
    members = read_source(spark, data_dir, "dw_members")
    return identity.resolve_merges(members, "dw_member_id", "merged_into_id")


MERGED_KEY_RESOLUTION_SQL = """
WITH RECURSIVE accounts AS (
    SELECT dw_member_id AS id, min(merged_into_id) AS target
    FROM dw_members WHERE dw_member_id IS NOT NULL GROUP BY ALL
), ends(id, outcome, final_id, hops) AS (
    SELECT id, if(target IS NULL, 'resolved', 'dangling'), coalesce(target, id),
           CAST(target IS NOT NULL AS BIGINT)
    FROM accounts WHERE target IS NULL OR target NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT accounts.id, outcome, final_id, hops + 1 FROM ends JOIN accounts ON target = ends.id
)
SELECT id AS dw_member_id, coalesce(outcome, 'cycle') AS outcome, final_id, hops
FROM accounts LEFT JOIN ends USING (id)
"""


def charge_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all charges, with merged member ids remapped to the surviving account.

    ``old_dw_member_id`` holds the original id. Charges with an unresolved merge chain are not
    remapped.
    """
    charges = read_source(spark, data_dir, "dw_charges")
    return identity.remap_merged_keys(
        charges, "dw_member_id", merged_key_resolution(spark, data_dir)
    )


CHARGE_REKEY_SQL = f"""
SELECT c.* REPLACE (if(outcome = 'resolved', final_id, c.dw_member_id) AS dw_member_id),
       c.dw_member_id AS old_dw_member_id
FROM dw_charges c LEFT JOIN ({MERGED_KEY_RESOLUTION_SQL}) m ON m.dw_member_id = c.dw_member_id
"""


def member_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one master record per surviving account, filling missing values from merged accounts.

    Also writes a cross-reference from each account to its survivor and quarantines rows without an
    account id. Returns the master records.
    """
    namespace = create_scratch_namespace(spark, "dwh")
    members = read_source(spark, data_dir, "dw_members")
    master_table, *auxiliary_tables = (
        Table(spark, f"{namespace}.{name}") for name in ("masters", "links", "keyless")
    )
    consolidate_accounts(
        members, "dw_member_id", "merged_into_id", master_table, *auxiliary_tables
    )
    return master_table.read()


MEMBER_CONSOLIDATION_SQL = """
WITH RECURSIVE accounts AS (
    SELECT dw_member_id AS id, min(merged_into_id) AS target
    FROM dw_members WHERE dw_member_id IS NOT NULL GROUP BY 1
), absorbed AS (
    SELECT id, id AS survivor, 0 AS hops FROM accounts WHERE target IS NULL
    UNION ALL
    SELECT accounts.id, survivor, hops + 1 FROM accounts JOIN absorbed ON target = absorbed.id
)
SELECT coalesce(survivor, m.dw_member_id) AS dw_member_id,
       first(full_name ORDER BY hops, full_name) FILTER (trim(full_name, ' ') <> '') AS full_name,
       first(email ORDER BY hops, email) FILTER (trim(email, ' ') <> '') AS email,
       first(phone ORDER BY hops, phone) FILTER (trim(phone, ' ') <> '') AS phone,
       first(birth_date ORDER BY hops, birth_date) FILTER (birth_date IS NOT NULL) AS birth_date,
       count(DISTINCT m.dw_member_id) AS n_accounts
FROM dw_members m LEFT JOIN absorbed ON id = m.dw_member_id
WHERE m.dw_member_id IS NOT NULL GROUP BY 1
"""
