"""Build the station dimension and audit referential integrity between it and the trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null, to_column, quote
from tallydock.operators.duplicates import keep_greatest
from tallydock.sources.literals import create_literal_df


def build_dimension(
    entities: DataFrame,
    lookup: DataFrame,
    entity_key: str,
    lookup_key: str,
    attributes: Sequence[Column],
) -> DataFrame:
    """Inner join entities to the lookup table, casting the lookup key to match the string entity key.

    String comparison keeps ``'03'`` distinct from 3, and leaves ``'n/a'`` unmatched without a cast error.
    """
    join_condition = entities[quote(entity_key)] == lookup[quote(lookup_key)].cast(
        "string"
    )
    return entities.join(lookup, join_condition).select(*attributes)


def station_dimension(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``station_id, station_name, region_name, capacity``. Duplicates on either side fan out."""
    attributes = [
        stations["station_id"],
        stations["name"].alias("station_name"),
        regions["name"].alias("region_name"),
        stations["capacity"],
    ]
    return build_dimension(stations, regions, "region_id", "region_id", attributes)


def station_regions(dimension: DataFrame) -> DataFrame:
    """Return the minimum ``region_name`` per ``start_station_id``, so joins to it cannot fan out."""
    return (
        dimension.filter(all_not_null(["station_id", "region_name"]))
        .groupBy(F.col("station_id").alias("start_station_id"))
        .agg(F.min("region_name").alias("region_name"))
    )


def find_dimension_join_issues(
    trips: DataFrame, stations: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Find start stations whose trips a dimension join would drop or duplicate, with the reason."""

    def count_rows_per_station(df: DataFrame, key: str, count_column: str) -> DataFrame:
        station_ids = df.select(F.col(key).alias("start_station_id")).dropna()
        return station_ids.groupBy("start_station_id").agg(
            F.count("*").alias(count_column)
        )

    dim_rows = F.zeroifnull("dim_rows")
    reason = (
        F.when(F.col("station_rows").isNull(), "unknown_station")
        .when(dim_rows == 0, "no_region")
        .otherwise("multiplied")
    )
    return (
        count_rows_per_station(trips, "start_station_id", "trip_rows")
        .join(
            count_rows_per_station(stations, "station_id", "station_rows"),
            "start_station_id",
            "left",
        )
        .join(
            count_rows_per_station(dimension, "station_id", "dim_rows"),
            "start_station_id",
            "left",
        )
        .filter(dim_rows != 1)
        .select(
            "start_station_id",
            reason.alias("reason"),
            dim_rows.alias("dim_rows"),
            "trip_rows",
        )
    )


def build_complete_dimension(
    trips: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build a dimension with exactly one row for every listed station or trip start station.

    A listed station keeps its highest-capacity row. Any other is an inferred member, flagged
    ``is_inferred`` and given the most frequent name in its trips. An unknown member row with a null
    id covers trips without a start station, so a null-safe join keeps every trip.
    """
    name = F.col("name")
    inferred = (
        trips.select("start_station_id", "start_station_name")
        .toDF("station_id", "name")
        .groupBy("station_id", name)
        .agg(F.count(name).alias("rows"))
        .groupBy("station_id")
        .agg(F.min_by(name, F.struct(-F.col("rows"), name)).alias("name"))
    )
    listed = stations.select(
        "station_id", name, "capacity", F.lit(True).alias("is_listed")
    )
    candidates = listed.unionByName(inferred, allowMissingColumns=True).dropna(
        subset="station_id"
    )
    region_lookup = station_regions(station_dimension(stations, regions)).toDF(
        "station_id", "region_name"
    )
    unknown_member = create_literal_df(
        trips.sparkSession,
        [("Unknown station", True)],
        "station_name string, is_inferred boolean",
    )
    return (
        keep_greatest(candidates, ["station_id"], ["is_listed", "capacity"])
        .join(region_lookup, "station_id", "left")
        .withColumn("is_inferred", F.col("is_listed").isNull())
        .select(
            "station_id",
            name.alias("station_name"),
            "region_name",
            "capacity",
            "is_inferred",
        )
        .unionByName(unknown_member, allowMissingColumns=True)
    )


def find_name_conflicts(df: DataFrame, key: str, name_column: str) -> DataFrame:
    """Find keys with multiple names and their most frequent name; ties go to the first in sort order."""
    name_counts = (
        df.filter(all_not_null([key, name_column]))
        .groupBy(to_column(key), to_column(name_column).alias("_name"))
        .agg(F.count("*").alias("_rows"))
    )
    return (
        name_counts.groupBy(to_column(key))
        .agg(
            F.count("*").alias("n_names"),
            F.min_by("_name", F.struct(-F.col("_rows"), "_name")).alias("usual_name"),
            F.max("_rows").alias("usual_rows"),
            (F.sum("_rows") - F.max("_rows")).alias("other_rows"),
        )
        .filter(F.col("n_names") > 1)
    )
