"""Enforce validation rules at load time: publish valid rows and quarantine the rest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import to_column, columns, concat_matching_names
from tallydock.operators.integrity import orphan_keys
from tallydock.parallel import together
from tallydock.skew import Lookup
from tallydock.sources.folders import materialize
from tallydock.sources.tables import Table


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``key`` exists in ``parent``, under the same name or as ``parent_key``.

    A null key is a violation only if ``required`` is true.
    """

    key: str
    parent: DataFrame
    parent_key: str | None = None
    required: bool = False


def validate_and_quarantine(
    df: DataFrame,
    rules: Mapping[str, Column | ForeignKey],
    target: Table,
    quarantine: Table,
    reasons: str = "failed_rules",
) -> None:
    """Overwrite ``target`` with the valid rows of ``df`` and ``quarantine`` with all the others.

    A rule is a foreign key, or a condition that is true for an invalid row. Quarantined rows keep
    all their columns and list their failed rules, in order, in the ``reasons`` column.

    Rows are joined to the orphan keys rather than to the parent table. The orphans are usually few
    enough to broadcast, which avoids shuffling ``df``.
    """
    spark = df.sparkSession
    foreign_keys = {
        name: rule for name, rule in rules.items() if isinstance(rule, ForeignKey)
    }
    flags = {name: f"_orphan_{index}" for index, name in enumerate(foreign_keys)}
    tasks = (
        partial(_build_orphan_lookup, df, rule, flags[name])
        for name, rule in foreign_keys.items()
    )
    lookups = together(spark, *tasks)

    flagged, violations = df, dict(rules)
    for (name, rule), lookup in zip(foreign_keys.items(), lookups):
        flagged = lookup.attach(flagged, keyed_like=df)
        violations[name] = F.col(flags[name]) | (
            F.lit(rule.required) & to_column(rule.key).isNull()
        )
    validated = flagged.select(
        *columns(df.columns), concat_matching_names(violations).alias(reasons)
    )
    if not all(lookup.small for lookup in lookups):
        validated = materialize(validated, "screened")

    is_valid = to_column(reasons) == ""
    together(
        spark,
        lambda: target.replace(validated.filter(is_valid).drop(reasons)),
        lambda: quarantine.replace(validated.filter(~is_valid)),
    )


def build_trip_rules(stations: DataFrame) -> dict[str, Column | ForeignKey]:
    """Return the validation rules for rejecting trips that would distort the fact table."""
    duration = F.col("duration_sec")
    return {
        "no_trip_id": F.col("trip_id").isNull(),
        "no_start_date": F.col("start_date").isNull(),
        "bad_duration": duration.isNull() | (duration <= 0),
        "unknown_station": ForeignKey(
            "start_station_id", stations, "station_id", required=True
        ),
    }


def _build_orphan_lookup(df: DataFrame, rule: ForeignKey, flag: str) -> Lookup:
    parent = rule.parent.select(to_column(rule.parent_key or rule.key).alias(rule.key))
    orphans = orphan_keys(df, parent, rule.key).select(
        to_column(rule.key), F.lit(True).alias(flag)
    )
    return Lookup.of(orphans, [rule.key])
