"""Point-in-time lookups of events against a history table.

Events and periods are unioned into one timeline per key and scanned in a single ordered pass. This
avoids joining each event to every period of its key, so the cost grows with the sum of the row
counts rather than their product.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null, to_column, columns
from tallydock.operators.ordered import (
    KeyOrder,
    SlicedWindowColumn,
    overall_max,
    running_max,
)
from tallydock.operators.periods import PeriodSpec
from tallydock.skew import distribution_hash


def as_of_join(
    events: DataFrame,
    time_column: str,
    history: DataFrame,
    spec: PeriodSpec,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``valid``, a struct of the start and ``value_columns`` of each event's effective period.

    This is the most recently started period at event time, provided it has not ended; otherwise
    ``valid`` is null. Ties on start are broken by the latest end, then the greatest values.
    """
    end = to_column(spec.end)
    version = F.struct(
        to_column(spec.start).alias("start"),
        end.isNull().alias("is_open"),
        end.alias("end"),
        F.struct(*columns([spec.start, *value_columns])).alias("valid"),
    )
    non_null_history = history.filter(all_not_null([*spec.keys, spec.start]))
    enriched_df = _with_as_of_maxima(
        events, time_column, non_null_history, spec, _latest=(running_max, version)
    )
    latest = F.col("_latest")
    is_effective = latest["is_open"] | (latest["end"] > to_column(time_column))
    return enriched_df.withColumn("valid", F.when(is_effective, latest["valid"])).drop(
        "_latest"
    )


def find_uncovered_events(
    events: DataFrame, time_column: str, history: DataFrame, spec: PeriodSpec
) -> DataFrame:
    """Return events not covered by any period of their key, skipping null keys and timestamps.

    ``reason`` is ``no_history``, ``before_first``, ``in_gap`` or ``after_last``.
    """
    event_time = to_column(time_column)
    end = to_column(spec.end)
    enriched_df = _with_as_of_maxima(
        events.filter(all_not_null([*spec.keys, time_column])),
        time_column,
        history.filter(spec.is_sound(allow_empty=False)),
        spec,
        _reach=(running_max, end),
        _endless=(running_max, end.isNull()),
        _last_start=(overall_max, to_column(spec.start)),
    )
    is_covered = F.coalesce(
        F.col("_endless") | (F.col("_reach") > event_time), F.lit(False)
    )
    reason = (
        F.when(F.col("_last_start").isNull(), "no_history")
        .when(F.col("_endless").isNull(), "before_first")
        .when(F.col("_last_start") > event_time, "in_gap")
        .otherwise("after_last")
    )
    return enriched_df.filter(~is_covered).select(
        *columns(events.columns), reason.alias("reason")
    )


def _with_as_of_maxima(
    events: DataFrame,
    time_column: str,
    history: DataFrame,
    spec: PeriodSpec,
    **aggregations: tuple[Callable[[str], SlicedWindowColumn], Column],
) -> DataFrame:
    """Add the maxima in ``aggregations`` to each event, computed over the periods of its key."""
    # Period rows have a null ``_turn``, so they sort before events with the same timestamp.
    event_rows = events.withColumns(
        {"_at": to_column(time_column), "_turn": distribution_hash(events)}
    )
    period_rows = history.select(
        *columns(spec.keys),
        to_column(spec.start).alias("_at"),
        *(expr.alias(name) for name, (_, expr) in aggregations.items()),
    )
    timeline = event_rows.unionByName(period_rows, allowMissingColumns=True)
    order = KeyOrder.fit(timeline, spec.keys, ["_at", "_turn"])
    if order.has_heavy_ties:
        aggregated_periods = order.group(period_rows, "_at").agg(
            *(F.max(name).alias(name) for name in aggregations)
        )
        timeline = event_rows.unionByName(aggregated_periods, allowMissingColumns=True)
    window_columns = {
        f"_seen{name}": agg_func(name) for name, (agg_func, _) in aggregations.items()
    }
    return (
        order.scan(timeline, has_values=F.col("_turn").isNull(), **window_columns)
        .filter(F.col("_turn").isNotNull())
        .select(
            *columns(events.columns),
            *(F.col(f"_seen{name}").alias(name) for name in aggregations),
        )
    )
