"""Registry of all predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallydock.queries import (
    duplicates,
    files,
    histories,
    integrity,
    load_checks,
    merges,
    models,
    periods,
    profiles,
    star,
    streams,
    warehouse,
    writes,
)

_MODULES = (
    warehouse,
    files,
    writes,
    star,
    merges,
    load_checks,
    duplicates,
    integrity,
    periods,
    histories,
    profiles,
    streams,
    models,
)


@dataclass(frozen=True)
class Query:
    """A job and its equivalent SQL query, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def description(self) -> str:
        """The job's docstring, whose first line is a standalone summary."""
        return inspect.getdoc(self.run)


QUERIES = {
    name: Query(job, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
