"""Incremental table loads from trip batches and daily station exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.dates import column_to_date, day_start
from tallydock.operators.extracts import split_at_cutoffs
from tallydock.operators.facts import FACT_COLUMNS
from tallydock.operators.snapshots import ExportLayout, build_change_feed
from tallydock.plans import merges
from tallydock.plans.compaction import (
    append_by_delivery,
    compact,
    get_partition_file_stats,
)
from tallydock.plans.surrogate_keys import SurrogateKeys
from tallydock.queries.schedule import RUN_DATES, split_by_arrival
from tallydock.queries.shared_sql import DATED_TRIPS, FACT_MEASURES, RECORD_FIELDS
from tallydock.sources.bikeshare import TRIP_RECORD, read_source
from tallydock.sources.day_tables import PARTITION_DATE, day_table, with_partition_date
from tallydock.sources.schemas import conform_to_schema
from tallydock.sources.tables import Table, create_scratch_namespace

STATION_EXPORTS = ExportLayout(
    keys=["station_id"],
    attributes=["name", "region_id", "capacity"],
    prefer=["capacity", "name", "region_id"],
)

# Deliver the three trip batches in order, then replay the second to exercise idempotency.
_DELIVERIES = (1, 2, 3, 2)

# One row per export and station, with the export's sequence number and the next export date.
_STATION_VERSIONS = """
numbered AS (
    SELECT export_date, row_number() OVER dates AS export_no,
           lead(export_date) OVER dates AS next_export
    FROM (SELECT DISTINCT export_date FROM station_exports) WINDOW dates AS (ORDER BY export_date)
), versions AS (
    SELECT * FROM station_exports JOIN numbered USING (export_date) WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_date, station_id
                               ORDER BY capacity DESC, name DESC, region_id DESC) = 1
)"""


def trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips into a raw table, keeping the most recently loaded version of each.

    Trips are merged in three batches, then the second is replayed as a no-op. Rows with a null
    trip id are quarantined. Returns the stored table.
    """
    raw = create_scratch_namespace(spark, "raw")
    table = merges.keyed_table(spark, f"{raw}.trips")
    quarantine = merges.batch_table(spark, f"{raw}.trips_without_id")
    trips = conform_to_schema(
        read_source(spark, data_dir, "trips"), f"{TRIP_RECORD}, loaded_at timestamp"
    )
    order_by = [
        "loaded_at",
        "duration_sec",
        "start_date",
        "start_station_id",
        "start_station_name",
    ]
    batches = split_by_arrival(trips)
    partitioner = merges.KeyPartitioner.fit(trips, "trip_id")
    for batch_no in _DELIVERIES:
        merges.upsert_latest(
            batches[batch_no - 1], batch_no, partitioner, order_by, table, quarantine
        )
    return table.read().select(*trips.columns)


TRIP_UPSERT_SQL = f"""
SELECT {RECORD_FIELDS}, loaded_at FROM {DATED_TRIPS} WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id
                           ORDER BY loaded_at DESC, duration_sec DESC, start_date DESC,
                                    start_station_id DESC, start_station_name DESC) = 1
"""


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trip batches into the fact table incrementally, without reprocessing earlier trips.

    The second of three batches is replayed and skipped. The result matches a full rebuild, plus
    ``last_batch``, the latest batch that updated each row.
    """
    dwh = create_scratch_namespace(spark, "dwh")
    fact = Table(spark, f"{dwh}.facts_trips_daily", ("trip_date",))
    applied_batches = merges.batch_table(spark, f"{dwh}.applied_batches")
    batches = split_by_arrival(read_source(spark, data_dir, "trips"))
    for batch_no in _DELIVERIES:
        merges.merge_fact(batches[batch_no - 1], batch_no, fact, applied_batches)
    return fact.read().select(*FACT_COLUMNS, "last_batch")


FACT_INCREMENTAL_MERGE_SQL = f"""
SELECT trip_date, start_station_id, {FACT_MEASURES},
       max(CASE WHEN loaded_at < '2018-01-02 05:00:00' THEN 1
                WHEN loaded_at < '2018-01-03 05:00:00' THEN 2 ELSE 3 END) AS last_batch
FROM {DATED_TRIPS} WHERE trip_date IS NOT NULL GROUP BY ALL
"""


def station_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed by comparing each daily station export with the previous one.

    The change type is ``added``, ``removed`` or ``changed``; the last lists the changed columns.
    """
    return build_change_feed(
        read_source(spark, data_dir, "station_exports"), STATION_EXPORTS
    )


STATION_SNAPSHOT_DIFF_SQL = f"""
WITH {_STATION_VERSIONS}, compared AS (
    SELECT coalesce(b.export_date, a.next_export) AS export_date,
           coalesce(b.station_id, a.station_id) AS station_id,
           CASE WHEN a.station_id IS NULL THEN 'added' WHEN b.station_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',', if(a.name IS DISTINCT FROM b.name, 'name', NULL),
                     if(a.region_id IS DISTINCT FROM b.region_id, 'region_id', NULL),
                     if(a.capacity IS DISTINCT FROM b.capacity, 'capacity', NULL)) AS differing
    FROM versions a
    FULL JOIN versions b ON a.station_id = b.station_id AND a.next_export = b.export_date
)
SELECT export_date, station_id, change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE export_date > (SELECT min(export_date) FROM numbered)
  AND (change_type <> 'changed' OR differing <> '')
"""


def station_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station exports into an SCD Type 1 dimension with soft deletes, and return it.

    Soft deletes avoid orphaning old fact rows. Each row has the latest attributes, the first and
    last seen dates, and ``is_active``, which is true if the station is in the latest export.
    """
    dimension = Table(spark, f"{create_scratch_namespace(spark, 'dwh')}.dim_stations")
    for exports in _build_export_batches(spark, data_dir):
        merges.merge_dimension(exports, STATION_EXPORTS, dimension)
    return dimension.read()


STATION_DIMENSION_UPSERT_SQL = f"""
WITH {_STATION_VERSIONS}
SELECT station_id, name, region_id, capacity, min(export_date) OVER station AS first_seen,
       export_date AS last_seen, next_export IS NULL AS is_active
FROM versions WINDOW station AS (PARTITION BY station_id)
QUALIFY export_date = max(export_date) OVER station
"""


def station_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge station exports into an SCD Type 2 history table, and return it.

    History is built from the earlier exports, then updated incrementally from the later ones. The
    ``start_dttm`` and ``end_dttm`` columns are compatible with the period audits.
    """
    history = Table(spark, f"{create_scratch_namespace(spark, 'dwh')}.station_history")
    for exports in _build_export_batches(spark, data_dir):
        merges.merge_history(exports, STATION_EXPORTS, history)
    return history.read()


STATION_HISTORY_MERGE_SQL = f"""
WITH {_STATION_VERSIONS}
SELECT station_id, CAST(min(export_date) AS TIMESTAMP) AS start_dttm,
       CAST(last(next_export ORDER BY export_no) AS TIMESTAMP) AS end_dttm,
       name, region_id, capacity
FROM (
    SELECT *, export_no - row_number() OVER (PARTITION BY station_id, name, region_id, capacity
                                             ORDER BY export_no) AS run
    FROM versions
) GROUP BY station_id, name, region_id, capacity, run
"""


def _build_export_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The exports before the first run date, then the others, then those once more."""
    exports = read_source(spark, data_dir, "station_exports")
    earlier, later = split_at_cutoffs(exports, "export_date", RUN_DATES[:1])
    return [earlier, later, later]


def surrogate_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable, sequential surrogate keys to stations and load the daily fact with them.

    The inputs are split into two loads at the first run date, and the second is replayed as a
    no-op. Audits both tables, then returns each key with its ``total_trips``.
    """
    dwh = create_scratch_namespace(spark, "dwh")
    keys = SurrogateKeys(
        Table(spark, f"{dwh}.station_keys"), "station_id", "dw_station_id"
    )
    fact = Table(spark, f"{dwh}.facts_trips_daily", ("trip_date",))
    applied_loads = merges.batch_table(spark, f"{dwh}.applied_loads")
    exports, trips = (
        read_source(spark, data_dir, name) for name in ("station_exports", "trips")
    )
    export_loads = split_at_cutoffs(exports, "export_date", RUN_DATES[:1])
    trip_loads = split_at_cutoffs(
        trips, "loaded_at", [day_start(trips, "loaded_at", RUN_DATES[0])]
    )
    for load_no in (1, 2, 2):
        station_ids = export_loads[load_no - 1].select("station_id")
        trip_batch = trip_loads[load_no - 1]
        keys.extend(station_ids.union(trip_batch.select("start_station_id")), load_no)
        keyed_trips = keys.substitute(trip_batch, "start_station_id")
        merges.merge_fact(keyed_trips, load_no, fact, applied_loads, keys.key)
    keys.verify(fact.read())
    totals = (
        fact.read().groupBy(keys.key).agg(F.sum("total_trips").alias("total_trips"))
    )
    key_mapping = keys.table.read()
    return key_mapping.join(totals, keys.key, "left").select(
        *key_mapping.columns, F.zeroifnull("total_trips").alias("total_trips")
    )


SURROGATE_KEY_LOAD_SQL = f"""
WITH sightings AS (
    SELECT start_station_id AS station_id, if(loaded_at < '2018-01-01', 1, 2) AS load,
           trip_id IS NOT NULL AND start_date IS NOT NULL AS counts
    FROM {DATED_TRIPS}
    UNION ALL SELECT station_id, if(export_date < '2018-01-01', 1, 2), false FROM station_exports
    UNION ALL SELECT NULL, 0, false
)
SELECT station_id, row_number() OVER (ORDER BY min(load), station_id) - 1 AS dw_station_id,
       min(load) AS first_load, count(*) FILTER (counts) AS total_trips
FROM sightings GROUP BY station_id
"""


def raw_file_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Compact the small files left by daily appends to the raw trips, without changing any rows.

    The table is written with separate files per arrival date, then compacted. Returns each
    partition's file counts before and after, with control totals of the compacted data.
    """
    raw = day_table(spark, f"{create_scratch_namespace(spark, 'raw')}.trips")
    trips = with_partition_date(read_source(spark, data_dir, "trips"), "start_date")
    append_by_delivery(raw, trips, column_to_date(trips, "loaded_at"))
    stats_before = compact(raw, target_bytes).toDF(
        PARTITION_DATE, "files_before", "bytes_before"
    )
    stats_after = get_partition_file_stats(raw).select(
        PARTITION_DATE, F.col("files").alias("files_after")
    )
    control_totals = (
        raw.read()
        .groupBy(PARTITION_DATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("trip_id").alias("n_trip_ids"),
            F.sum("duration_sec").alias("sum_duration_sec"),
        )
    )
    # Union and aggregate instead of joining, to preserve the null partition.
    combined = stats_before.unionByName(stats_after, True).unionByName(
        control_totals, True
    )
    measures = (F.max(name).alias(name) for name in combined.columns[1:])
    return combined.groupBy(PARTITION_DATE).agg(*measures)
