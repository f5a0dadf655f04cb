"""History table transformations: coverage spans, period compaction and period repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.columns import all_not_null, to_column, columns, sort_key
from tallydock.operators.ordered import (
    KeyOrder,
    SlicedWindowColumn,
    lead_value,
    lag_value,
    running_max,
    running_min,
    running_sum,
)
from tallydock.operators.periods import PeriodSpec
from tallydock.skew import repeat_rows
from tallydock.sources.folders import materialize


def compute_coverage_spans(history: DataFrame, periods: PeriodSpec) -> DataFrame:
    """Merge each key's periods into spans that contain no gap longer than the tolerance.

    Unlike the gap audit, this considers all earlier periods, so a nested period never splits a
    span.
    """
    start = to_column(periods.start)
    end = to_column(periods.end)
    valid_df = history.filter(periods.is_sound(allow_empty=True))
    order = KeyOrder.fit(valid_df, periods.keys, [start])
    periods_by_start = order.group(valid_df, start).agg(
        F.max(end).alias("_end"),
        F.bool_or(end.isNull()).alias("_open"),
        F.count("*").alias("_rows"),
    )
    is_bounded = ~F.col("_endless")
    max_end = F.col("_reach")
    spans = _keep_last_row_per_run(
        periods_by_start,
        order,
        start,
        weight=F.col("_rows"),
        breaks=is_bounded & periods.is_gap(history, max_end, F.col("_next_start")),
        _reach=running_max("_end"),
        _endless=running_max("_open"),
    )
    return spans.select(
        *columns(periods.keys),
        F.col("_run_start").alias("span_start"),
        F.when(is_bounded, max_end).alias("span_end"),
        F.col("_run_weight").alias("n_periods"),
        F.col("_next_start").alias("next_span_start"),
    )


def compact_periods(
    history: DataFrame, periods: PeriodSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive periods with equal ``tracked_cols`` values, preserving gaps and overlaps."""
    start = to_column(periods.start)
    end = to_column(periods.end)
    next_start = F.col("_next_start")
    valid_df = history.filter(periods.is_sound(allow_empty=True))
    order = KeyOrder.fit(valid_df, periods.keys, [start, end, *tracked_cols])
    deduplicated = order.group(valid_df, start, end, *tracked_cols).agg(
        F.lit(1).alias("_one")
    )
    is_contiguous = (
        end.isNotNull()
        & (end <= next_start)
        & ~periods.is_gap(history, end, next_start)
    )
    runs = _keep_last_row_per_run(
        deduplicated,
        order,
        start,
        weight=F.col("_one"),
        breaks=~(is_contiguous & (F.col("_next_values") == sort_key(tracked_cols))),
        _next_values=lead_value(sort_key(tracked_cols)),
    )
    return runs.select(
        *columns(periods.keys),
        F.col("_run_no").alias("run_no"),
        *columns(tracked_cols),
        F.col("_run_start").alias(periods.start),
        end,
        F.col("_run_weight").alias("n_periods"),
    )


def repair_periods(
    history: DataFrame, periods: PeriodSpec, tiebreakers: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split a history table into repaired rows that pass the period audit and rejected rows.

    Rows are deduplicated by key and start, keeping the one with the latest end and then the highest
    ``tiebreakers`` values. Its end is set to the next start if it is open-ended (``closed``),
    overlaps (``trimmed``) or leaves a gap (``extended``). ``repair`` records the action and
    ``old_<end>`` the original end; both are preserved across later runs unless a new repair
    replaces the action. All other rows are rejected unchanged, with a ``reason``.
    """
    start = to_column(periods.start)
    end = to_column(periods.end)
    next_start = F.col("_next_start")
    all_cols = columns(history.columns)
    is_valid = periods.is_sound(allow_empty=True)
    value_cols = [
        *tiebreakers,
        *(
            name
            for name in history.columns
            if name not in (*periods.names, *tiebreakers)
        ),
    ]
    valid_df = history.filter(is_valid)
    order = KeyOrder.fit(
        valid_df, periods.keys, [start, end.isNull(), end, *value_cols]
    )
    deduplicated = order.group(valid_df, start, end, *value_cols).agg(
        F.count("*").alias("_copies")
    )
    ranked = materialize(
        order.scan(deduplicated, _next_start=lead_value(start)), "repair"
    )

    is_last_for_start = ~next_start.eqNullSafe(start)
    repair = (
        F.when(next_start.isNull(), "none")
        .when(end.isNull(), "closed")
        .when(end > next_start, "trimmed")
        .when(periods.is_gap(history, end, next_start), "extended")
        .otherwise("none")
    )
    old_end = f"old_{periods.end}"
    corrections = {
        periods.end: F.when(repair == "none", end).otherwise(next_start),
        old_end: end,
        "repair": repair,
    }
    if corrections.keys() <= set(history.columns):
        was_repaired = F.coalesce(F.col("repair") != "none", F.lit(False))
        corrections[old_end] = F.when(was_repaired, to_column(old_end)).otherwise(end)
        keep_prior_repair = was_repaired & (repair == "none")
        corrections["repair"] = F.when(keep_prior_repair, F.col("repair")).otherwise(
            repair
        )
    repaired = (
        ranked.filter(is_last_for_start)
        .select(*all_cols, next_start)
        .withColumns(corrections)
    )

    duplicate_counts = ranked.select(
        *all_cols, (F.col("_copies") - is_last_for_start.cast("int")).alias("_surplus")
    )
    duplicates = repeat_rows(duplicate_counts, "_surplus").withColumn(
        "reason", F.lit("same_start")
    )
    reject_reason = F.when(~all_not_null(periods.keys), "no_key").when(
        start.isNull(), "no_start"
    )
    invalid_df = history.filter(~is_valid).withColumn(
        "reason", reject_reason.otherwise("reversed")
    )
    return repaired.drop("_next_start"), invalid_df.union(duplicates)


def _keep_last_row_per_run(
    df: DataFrame,
    order: KeyOrder,
    start: Column,
    weight: Column,
    breaks: Column,
    **window_cols: SlicedWindowColumn,
) -> DataFrame:
    """Keep the last row of each run, adding ``_run_no``, ``_run_start`` and ``_run_weight``.

    ``breaks`` is true where the next row starts a new run; it may reference ``_next_start`` and
    ``window_cols``. Each run's start and weight are derived using the previous run's last row, so
    no group-by is needed.
    """
    windowed = order.scan(
        df,
        _next_start=lead_value(start),
        _first_start=running_min(start),
        _weight=running_sum(weight),
        **window_cols,
    )
    runs = order.scan(
        order.settle(windowed.filter(F.col("_next_start").isNull() | breaks)),
        _run_no=running_sum(F.lit(1)),
        _resumed_at=lag_value("_next_start"),
        _weight_before=lag_value("_weight"),
    )
    return runs.withColumns(
        {
            "_run_start": F.coalesce("_resumed_at", "_first_start"),
            "_run_weight": F.col("_weight") - F.zeroifnull("_weight_before"),
        }
    )
