"""Schemas and readers for the bike-share source tables, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schema of a trip record in a landed CSV shard.
TRIP_RECORD = (
    "trip_id bigint, start_date timestamp, start_station_id string, start_station_name string, "
    "duration_sec bigint"
)
TRIPS = (
    f"{TRIP_RECORD}, end_date timestamp, end_station_id string, bike_id bigint, "
    "rider_type string, rider_note string, loaded_at timestamp"
)
STATIONS = "station_id string, name string, region_id string, capacity bigint"
REGIONS = "region_id bigint, name string"

SCHEMAS = {
    "trips": TRIPS,
    "trip_lines": "file_path string, line_no bigint, line_text string",
    "stations": STATIONS,
    "station_exports": f"export_date date, {STATIONS}",
    "regions": REGIONS,
    "bike_trips_daily": "trip_date date, number_of_trips_daily bigint, fleet_code string",
    "load_signals": "object_name string, written_at timestamp",
    "dw_members": (
        "dw_member_id bigint, full_name string, email string, phone string, birth_date date, "
        "merged_into_id bigint"
    ),
    "dw_member_history": (
        "dw_member_id bigint, dw_card_id bigint, dw_plan_id bigint, start_dttm timestamp_ntz, "
        "end_dttm timestamp_ntz, dw_source string, batch_id string"
    ),
    "dw_charges": (
        "dw_charge_id bigint, dw_member_id bigint, dw_card_id bigint, dw_plan_id bigint, "
        "trip_id bigint, charge_dttm timestamp_ntz, amount_cents bigint, dw_source string, "
        "batch_id string"
    ),
    "member_reviews": (
        "review_id bigint, left_member_id bigint, right_member_id bigint, queued_at timestamp, "
        "same_person boolean"
    ),
}


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def discover_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read any table in ``data_dir``, inferring the schema from its files. Used by the audits."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
