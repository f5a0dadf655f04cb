"""Daily load pipeline: load three raw tables, build the fact and dimension, validate, and signal.

Every step processes all run dates at once, so a backfill scans the source as many times as a
single-day run. Every step also overwrites its output, so rerunning a date is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.counts import count_rows_per_day, check_table_not_empty
from tallydock.operators.dimensions import station_dimension
from tallydock.operators.duplicates import find_mismatched_keys
from tallydock.operators.extracts import extract_days
from tallydock.operators.facts import daily_fact
from tallydock.parallel import together
from tallydock.plans.warehouse import Warehouse
from tallydock.sources import bikeshare, csv_files
from tallydock.sources.day_tables import PARTITION_DATE, with_partition_date
from tallydock.sources.declared import Source
from tallydock.sources.literals import create_literal_df
from tallydock.sources.tables import Table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "run_date date, raw_rows bigint, fact_rows bigint, dim_rows bigint, complete boolean"


@dataclass(frozen=True)
class DailyLoad:
    """Loads trips, stations and regions into ``warehouse``. Raw tables keep all source columns.

    With ``through_csv``, each source is first landed as CSV, which leaves a dated audit trail.
    Disabling it saves two writes and produces the same raw, fact and dimension tables.
    """

    warehouse: Warehouse
    trips: DataFrame
    stations: DataFrame
    regions: DataFrame
    through_csv: bool = True

    @classmethod
    def from_folder(
        cls, warehouse: Warehouse, data_dir: str, through_csv: bool = True
    ) -> DailyLoad:
        """Create a load from the Parquet tables in ``data_dir``."""
        names = ("trips", "stations", "regions")
        source_dfs = (
            bikeshare.read_source(warehouse.spark, data_dir, name) for name in names
        )
        return cls(warehouse, *source_dfs, through_csv=through_csv)

    @classmethod
    def from_sources(
        cls,
        warehouse: Warehouse,
        sources: Mapping[str, Source],
        through_csv: bool = True,
    ) -> DailyLoad:
        """Create a load from the declared ``trips``, ``stations`` and ``regions`` sources."""
        source_dfs = {
            name: source.read(warehouse.spark) for name, source in sources.items()
        }
        return cls(warehouse, **source_dfs, through_csv=through_csv)

    def run(self, run_dates: Sequence[date]) -> DataFrame:
        """Load the run dates and return the report from :meth:`check_and_signal`."""
        if not run_dates:
            return create_literal_df(self.warehouse.spark, [], _REPORT_SCHEMA)
        self.load_raw(run_dates)
        self.build_star(run_dates)
        return self.check_and_signal(run_dates)

    def resume(self, run_dates: Sequence[date]) -> DataFrame:
        """Load and report on only the run dates that have no completion signal."""
        return self.run(sorted(set(run_dates) - self.warehouse.completed_loads.dates()))

    def catch_up(self, run_dates: Sequence[date]) -> DataFrame:
        """Like :meth:`resume`, but also reload the dates whose trips have changed in the source."""
        up_to_date = set(run_dates) & self.warehouse.completed_loads.dates()
        if up_to_date:
            stored = self.warehouse.raw_trips.read_partitions(up_to_date)
            changed = find_mismatched_keys(
                self._extract(up_to_date), stored, [PARTITION_DATE]
            )
            up_to_date -= {row[0] for row in changed.collect()}
        return self.run(sorted(set(run_dates) - up_to_date))

    def load_raw(self, run_dates: Sequence[date]) -> None:
        """Clear the dates' signals, then overwrite their trips and all stations and regions."""
        self.warehouse.create_namespaces()
        self.warehouse.completed_loads.withdraw(run_dates)
        together(
            self.warehouse.spark,
            lambda: self._load_trips(run_dates),
            self._load_stations,
            lambda: self._load_regions(run_dates),
        )

    def build_star(self, run_dates: Sequence[date]) -> None:
        """Rebuild the dimension and the dates' fact and departure partitions from raw tables."""
        warehouse = self.warehouse
        trips = warehouse.raw_trips.read_partitions(run_dates)
        departures = trips.select("start_date", "start_station_name", PARTITION_DATE)
        dimension = station_dimension(
            warehouse.raw_stations.read(), warehouse.raw_regions.read()
        )
        together(
            warehouse.spark,
            lambda: warehouse.fact.replace_partitions(daily_fact(trips), run_dates),
            lambda: warehouse.departures.unshuffled().replace_partitions(
                departures, run_dates
            ),
            lambda: warehouse.dimension.replace(dimension),
        )

    def check_and_signal(self, run_dates: Sequence[date]) -> DataFrame:
        """Check row counts, and signal each date for which the fact and dimension have rows.

        Returns ``run_date, raw_rows, fact_rows, dim_rows, complete`` for every date. A date that
        fails is not rolled back and does not block the others.
        """
        warehouse = self.warehouse
        raw_counts, fact_counts, dim_check = together(
            warehouse.spark,
            lambda: _count_stored_rows(warehouse.raw_trips, run_dates),
            lambda: _count_stored_rows(warehouse.fact, run_dates),
            lambda: check_table_not_empty(warehouse.dimension.read()).first(),
        )
        rows = []
        for day in sorted(fact_counts):
            is_complete = fact_counts[day] > 0 and dim_check.passed
            rows.append(
                (
                    day,
                    raw_counts[day],
                    fact_counts[day],
                    dim_check.row_count,
                    is_complete,
                )
            )
            if not is_complete:
                empty_table = (
                    warehouse.fact if dim_check.passed else warehouse.dimension
                )
                log.warning(
                    "%s is not signalled: %s has no rows for it", day, empty_table.name
                )
        report = create_literal_df(warehouse.spark, rows, _REPORT_SCHEMA)
        warehouse.completed_loads.send(
            report.filter(F.col("complete")).drop("complete")
        )
        return report

    def _load_stations(self) -> None:
        warehouse = self.warehouse
        stations = self.stations
        if self.through_csv:
            folder = warehouse.landing("stations")
            csv_files.export_csv(stations, folder)
            stations = csv_files.read_export(warehouse.spark, folder, stations.schema)
        warehouse.raw_stations.replace(stations)

    def _load_regions(self, run_dates: Sequence[date]) -> None:
        warehouse, regions = self.warehouse, self.regions
        if self.through_csv:
            root = warehouse.landing("regions")
            latest = [max(run_dates)]
            csv_files.write_snapshots(regions, root, run_dates)
            snapshot = csv_files.read_dated(
                warehouse.spark, root, regions.schema, days=latest
            )
            regions = snapshot.drop(csv_files.SNAPSHOT_DATE)
        warehouse.raw_regions.replace(regions)

    def _extract(self, run_dates: Iterable[date]) -> DataFrame:
        return with_partition_date(
            extract_days(self.trips, "start_date", run_dates), "start_date"
        )

    def _load_trips(self, run_dates: Sequence[date]) -> None:
        warehouse = self.warehouse
        trips = self._extract(run_dates)
        if not self.through_csv:
            warehouse.raw_trips.salted().replace_partitions(trips, run_dates)
            return
        # Staging partitions the trips by day, so downstream writes need no shuffle.
        warehouse.staged_trips.salted().replace_partitions(trips, run_dates)
        root = warehouse.landing("trips")
        staged = warehouse.staged_trips.read_partitions(run_dates)
        csv_files.export_dated(staged, root, PARTITION_DATE, run_dates, rebalance=False)
        schema = self.trips.schema
        landed = csv_files.read_dated(
            warehouse.spark, root, schema, PARTITION_DATE, run_dates
        )
        warehouse.raw_trips.unshuffled().replace_partitions(landed, run_dates)


def _count_stored_rows(table: Table, run_dates: Sequence[date]) -> dict[date, int]:
    return dict(
        count_rows_per_day(table.read(), table.partition_by[0], run_dates).collect()
    )
