"""Warehouse layout: namespaces, tables and storage paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tallydock.sources.day_tables import day_table
from tallydock.sources.folders import qualify_path, create_scratch_folder
from tallydock.sources.signals import SignalTable
from tallydock.sources.tables import Table, create_namespace

LAYERS = ("staging", "raw", "dwh", "mart")


class Warehouse:
    """Four namespaces and a landing area under the shared folder ``root``.

    ``prefix`` is prepended to each namespace name, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        staging, raw, dwh, mart = (prefix + layer for layer in LAYERS)

        self.staged_trips = day_table(spark, f"{staging}.trips")
        self.departures = day_table(spark, f"{staging}.departures")
        self.raw_trips = day_table(spark, f"{raw}.trips")
        self.raw_stations = Table(spark, f"{raw}.stations")
        self.raw_regions = Table(spark, f"{raw}.regions")
        self.fact = Table(spark, f"{dwh}.facts_trips_daily", ("trip_date",))
        self.dimension = Table(spark, f"{dwh}.dim_stations")
        self.mart = Table(spark, f"{mart}.sum_total_trips_daily", ("trip_date",))
        self.completed_loads = SignalTable(spark, f"{dwh}.completed_loads")
        self.completed_refreshes = SignalTable(spark, f"{mart}.completed_refreshes")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def create_namespaces(self) -> None:
        """Create any missing namespaces."""
        for layer in LAYERS:
            create_namespace(self.spark, self.prefix + layer, f"{self.root}/{layer}")

    def landing(self, source: str) -> str:
        """Return the landing folder for a source's CSV exports."""
        return f"{self.root}/landing/{source}"
