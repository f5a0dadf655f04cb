"""Mart refresh: publish daily metrics for the dates whose load has signalled completion."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.marts import compute_daily_trip_totals
from tallydock.plans.warehouse import Warehouse
from tallydock.sources.literals import create_literal_df
from tallydock.sources.schemas import as_schema, conform_to_schema

log = logging.getLogger(__name__)

MART_SCHEMA = "trip_date date, number_of_trips_daily bigint"

_REFRESH_SIGNAL_SCHEMA = "run_date date, load_signal_micros bigint"


def refresh_mart(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    metrics: DataFrame | None = None,
    signalled: Collection[date] | None = None,
) -> list[date]:
    """Overwrite each ready date's mart partition, signal it, and return the published dates.

    ``metrics`` defaults to the daily totals of the fact table, and ``signalled`` to the dates
    with a completed load. The job does not wait: dates that are not ready are left unchanged.
    """
    warehouse.create_namespaces()
    warehouse.mart.prepare(as_schema(MART_SCHEMA))
    load_times = _get_load_signal_times(warehouse)
    ready_dates = sorted(
        set(run_dates) & set(load_times if signalled is None else signalled)
    )
    for day in sorted(set(run_dates) - set(ready_dates)):
        log.warning("%s is not published: its load has not signalled", day)
    if not ready_dates:
        return ready_dates
    if metrics is None:
        metrics = compute_daily_trip_totals(warehouse.fact.read_partitions(ready_dates))
    warehouse.completed_refreshes.withdraw(ready_dates)
    warehouse.mart.replace_partitions(
        conform_to_schema(metrics, MART_SCHEMA), ready_dates
    )
    # Record which load was published, so a load that finishes mid-refresh is detected as newer.
    signal_rows = [(day, load_times.get(day)) for day in ready_dates]
    warehouse.completed_refreshes.send(
        create_literal_df(warehouse.spark, signal_rows, _REFRESH_SIGNAL_SCHEMA)
    )
    return ready_dates


def get_stale_dates(warehouse: Warehouse) -> set[date]:
    """Return the published dates that have since been reloaded or are being reloaded now."""
    load_times = _get_load_signal_times(warehouse)
    return {
        day
        for day, load_time in _get_published_load_times(warehouse).items()
        if load_time != load_times.get(day)
    }


def get_pending_dates(warehouse: Warehouse) -> list[date]:
    """Return the signalled dates whose latest load has not been published to the mart."""
    unpublished = (
        _get_load_signal_times(warehouse).items()
        - _get_published_load_times(warehouse).items()
    )
    return sorted(day for day, _ in unpublished)


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Return all published rows as ``trip_date, number_of_trips_daily``."""
    return conform_to_schema(warehouse.mart.read(), MART_SCHEMA)


def _get_load_signal_times(warehouse: Warehouse) -> dict[date, int]:
    return warehouse.completed_loads.recorded(F.unix_micros("signalled_at"))


def _get_published_load_times(warehouse: Warehouse) -> dict[date, int | None]:
    return warehouse.completed_refreshes.recorded(F.col("load_signal_micros"))
