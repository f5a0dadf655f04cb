"""Data profiling jobs: exact column statistics and sketch-based estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators import profiling, sketches
from tallydock.plans.key_filters import probe_key_filter, store_key_filter
from tallydock.sources.bikeshare import discover_source, read_source
from tallydock.sources.tables import Table, create_scratch_namespace

CHARGE_KEYS = ("dw_charge_id", "dw_member_id", "dw_card_id", "dw_plan_id")
LINKED_TABLES = (
    "trips",
    "dw_members",
    "dw_member_history",
    "dw_charges",
    "member_reviews",
)


def table_profile(
    spark: SparkSession, data_dir: str, table: str = "trips"
) -> DataFrame:
    """Compute exact null, distinct and duplicate counts for every column of a table.

    ``top_rows``, the count of the most frequent value, helps detect placeholders and hot keys.
    """
    return profiling.profile_columns(discover_source(spark, data_dir, table))


TABLE_PROFILE_SQL = """
WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
    UNION ALL SELECT column_name, NULL, 0 FROM (DESCRIBE trips)
)
SELECT column_name, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n) FILTER (value IS NULL) AS BIGINT) AS n_null, count(value) AS n_distinct,
       count(value) FILTER (n > 1) AS n_duplicated, max(if(value IS NULL, 0, n)) AS top_rows
FROM counted GROUP BY ALL
"""


def candidate_key_search(
    spark: SparkSession, data_dir: str, table: str = "dw_member_history"
) -> DataFrame:
    """Evaluate each combination of up to three columns as a candidate key for the table.

    Exact duplicate rows are ignored. A combination with zero ``surplus_rows`` is a unique key.
    """
    return profiling.evaluate_candidate_keys(discover_source(spark, data_dir, table))


CANDIDATE_KEY_SEARCH_SQL = """
WITH names AS (
    SELECT column_name AS name, row_number() OVER () AS place FROM (DESCRIBE dw_member_history)
), sets AS (
    SELECT DISTINCT array_to_string(list_sort(list_distinct([a.name, b.name, c.name])), ',')
                        AS key_columns,
           list_sort(list_distinct([a.place, b.place, c.place])) AS places
    FROM names a, names b, names c
), different AS (
    SELECT DISTINCT list_value(*COLUMNS(*)) AS cells
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dw_member_history)
), counted AS (
    SELECT key_columns, list_select(cells, places), count(*) AS n FROM sets, different GROUP BY ALL
)
SELECT key_columns, count(*) FILTER (n > 1) AS duplicate_values,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM sets LEFT JOIN counted USING (key_columns) GROUP BY ALL
"""


def foreign_key_discovery(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LINKED_TABLES
) -> DataFrame:
    """Find foreign key candidates by comparing the values of integer columns.

    The integrity audit matches keys by name, so it misses columns such as ``merged_into_id``. A
    column's most likely parent has the highest ``score`` and ``rank`` 1.
    """
    sources = {name: discover_source(spark, data_dir, name) for name in tables}
    return profiling.find_foreign_key_candidates(sources)


FOREIGN_KEY_DISCOVERY_SQL = """
WITH integers AS (
    SELECT 'trips' AS table_name, trip_id, duration_sec, bike_id FROM trips
    UNION ALL BY NAME SELECT 'dw_members' AS table_name, COLUMNS('_id$') FROM dw_members
    UNION ALL BY NAME SELECT 'member_reviews' AS table_name, COLUMNS('_id$') FROM member_reviews
    UNION ALL BY NAME
    SELECT 'dw_member_history' AS table_name, COLUMNS('^dw.*id$') FROM dw_member_history
    UNION ALL BY NAME
    SELECT 'dw_charges' AS table_name, COLUMNS('^dw.*id$'), trip_id, amount_cents FROM dw_charges
), counted AS (
    SELECT table_name, name, value, count(*) OVER whole AS n_values,
           sum(count(*)) OVER whole AS n_rows, avg(value) OVER whole AS mean,
           CAST(max(value) OVER whole AS HUGEINT) - min(value) OVER whole + 1 AS width
    FROM (UNPIVOT integers ON COLUMNS(* EXCLUDE table_name)) GROUP BY table_name, name, value
    WINDOW whole AS (PARTITION BY table_name, name)
), pairs AS (
    SELECT c.table_name AS child_table, c.name AS child_column, p.table_name AS parent_table,
           p.name AS parent_column, c.n_values AS child_values, p.n_values AS parent_values,
           p.width, count(*) AS shared_values,
           greatest(0, least((CAST(max(value) AS HUGEINT) - min(value) + 1) / p.width,
                             1 - 2 * abs(avg(value) - min(p.mean)) / p.width)) AS spread
    FROM counted c JOIN counted p USING (value)
    WHERE (c.table_name, c.name) <> (p.table_name, p.name) AND p.n_values / p.n_rows >= 0.9
    GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING shared_values / child_values >= 0.9
), scored AS (
    SELECT * EXCLUDE (width, spread), round(shared_values / child_values * (
        0.75 * (1 - parent_values / width * (1 - spread))
        + if(list_has_all(['dw', 'id', 'key'], list_intersect(string_split(child_column, '_'),
                                                             string_split(parent_column, '_'))),
             0, 0.25)), 3) AS score
    FROM pairs
)
SELECT *, CAST(row_number() OVER best_first AS INTEGER) AS rank FROM scored
WINDOW best_first AS (
    PARTITION BY child_table, child_column ORDER BY score DESC, parent_table, parent_column
)
"""


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each charge key, per load batch and overall.

    Far more ``key_rows`` than distinct charge ids suggests a batch was loaded twice. The overall
    estimates are computed from the stored per-batch sketches.
    """
    sketch_table = Table(
        spark, f"{create_scratch_namespace(spark, 'dwh')}.charge_key_sketches"
    )
    charges = read_source(spark, data_dir, "dw_charges")
    sketch_table.replace(sketches.build_key_sketches(charges, CHARGE_KEYS, "batch_id"))
    return sketches.estimate_distinct_keys(sketch_table.read(), CHARGE_KEYS, "batch_id")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with an estimated frequency of at least 0.4% in each charge key column.

    These hot keys are usually placeholders or shared accounts. The count error is at most 0.05% of
    the column's non-null rows.
    """
    charges = read_source(spark, data_dir, "dw_charges")
    return sketches.estimate_frequent_values(
        charges, [*CHARGE_KEYS, "trip_id"], share=0.004, error=0.0005
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned trip ids in the charges using a stored Bloom filter of all trip ids.

    Every returned id is a true orphan, but filter false positives hide about one orphan in 5,000.
    Probing the filter does not scan the trips table.
    """
    filter_table = Table(
        spark, f"{create_scratch_namespace(spark, 'dwh')}.trip_id_filter"
    )
    store_key_filter(read_source(spark, data_dir, "trips"), "trip_id", filter_table)
    return probe_key_filter(
        read_source(spark, data_dir, "dw_charges"), "trip_id", filter_table
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median, 90th and 99th percentile of trip duration.

    Unlike the mean in the fact table, these are robust to outliers such as multi-day rentals.
    """
    quantiles = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
    trips = read_source(spark, data_dir, "trips")
    return sketches.estimate_quantiles(
        trips, ["start_station_id"], "duration_sec", quantiles
    )
