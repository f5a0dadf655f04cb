"""Build change feeds and slowly changing dimensions (SCD) from dated full exports of a table.

Each export is first deduplicated by key, so a window partitioned by key holds at most one row per
export date. Dates without an export are skipped rather than treated as empty snapshots.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallydock.functions.columns import (
    all_not_null,
    to_column,
    columns,
    concat_matching_names,
)
from tallydock.operators.duplicates import keep_greatest
from tallydock.sources.literals import create_literal_df


@dataclass(frozen=True)
class ExportLayout:
    """Column layout of dated exports. Deduplication keeps a key's greatest row by ``prefer``."""

    keys: Sequence[str]
    attributes: Sequence[str]
    prefer: Sequence[str] = ()
    day: str = "export_date"


def get_export_dates(exports: DataFrame, layout: ExportLayout) -> list[date]:
    """Return the distinct export dates in ascending order."""
    return sorted(
        row[0] for row in exports.select(to_column(layout.day)).distinct().collect()
    )


def select_keyed_rows(exports: DataFrame, layout: ExportLayout) -> DataFrame:
    """Select the date, key and attribute columns of rows whose key columns are all non-null."""
    names = [layout.day, *layout.keys, *layout.attributes]
    return exports.filter(all_not_null(layout.keys)).select(*columns(names))


def build_change_feed(exports: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between consecutive exports."""
    dates = get_export_dates(exports, layout)
    state_df = _with_adjacent_export_state(
        _deduplicate_exports(exports, layout), layout, dates
    )
    diff_names = concat_matching_names(
        {
            name: ~to_column(name).eqNullSafe(F.col("_before")[name])
            for name in layout.attributes
        }
    )
    changed_columns = F.when(F.col("_was_there") & (diff_names != ""), diff_names)
    is_added = ~F.col("_was_there") & F.col("_previous_export").isNotNull()
    is_removed = ~F.col("_stays") & F.col("_next_export").isNotNull()
    upsert_event = F.struct(
        to_column(layout.day).alias("_date"),
        F.when(is_added, "added")
        .when(changed_columns.isNotNull(), "changed")
        .alias("change_type"),
        changed_columns.alias("changed_columns"),
    )
    delete_event = F.struct(
        F.col("_next_export").alias("_date"),
        F.when(is_removed, "removed").alias("change_type"),
        F.lit(None).cast("string").alias("changed_columns"),
    )
    keys = columns(layout.keys)
    return (
        state_df.select(*keys, F.inline(F.array(upsert_event, delete_event)))
        .filter(F.col("change_type").isNotNull())
        .select(
            F.col("_date").alias(layout.day), *keys, "change_type", "changed_columns"
        )
    )


def update_history(
    history: DataFrame | None,
    exports: DataFrame,
    layout: ExportLayout,
    incoming_dates: Collection[date],
    merged_dates: Collection[date],
) -> DataFrame:
    """Merge exports into an SCD Type 2 history: one period per key and run of unchanged exports.

    ``incoming_dates`` are the dates of ``exports``; ``merged_dates`` are those already merged into
    ``history``. An export is effective until the next date in either set. That interval is removed
    from the stored periods and rebuilt from the export, so exports may arrive out of order or be
    redelivered.
    """
    dates = sorted({*incoming_dates, *merged_dates})
    start = F.col("start_dttm")
    end = F.col("end_dttm")
    keys = columns(layout.keys)
    attributes = columns(layout.attributes)
    new_periods = _with_adjacent_export_dates(
        _deduplicate_exports(exports, layout), layout, dates
    ).select(
        *keys,
        to_column(layout.day).cast("timestamp_ntz").alias("start_dttm"),
        F.col("_next_export").cast("timestamp_ntz").alias("end_dttm"),
        *attributes,
    )
    if history is None:
        return _merge_adjacent_periods(new_periods, layout)
    if not incoming_dates:
        return history
    is_affected = end.isNull() | (
        end >= F.lit(min(incoming_dates)).cast("timestamp_ntz")
    )
    retained_periods = _exclude_incoming_dates(
        history.filter(is_affected), dates, set(incoming_dates)
    )
    return _merge_adjacent_periods(
        new_periods.unionByName(retained_periods), layout
    ).unionByName(history.filter(~is_affected))


def upsert_dimension(
    dimension: DataFrame | None,
    exports: DataFrame,
    layout: ExportLayout,
    latest_date: date | None,
) -> DataFrame:
    """Upsert exports into a dimension of each key's latest attributes and first/last seen dates.

    ``is_active`` marks the keys in the export dated ``latest_date``; other keys are retained.
    Exports may arrive in any order.
    """
    records_df = (
        select_keyed_rows(exports, layout)
        .withColumn("first_seen", to_column(layout.day))
        .withColumnRenamed(layout.day, "last_seen")
    )
    if dimension is not None:
        records_df = records_df.unionByName(dimension.drop("is_active"))
    order_columns = dict.fromkeys(["last_seen", *layout.prefer, *layout.attributes])
    keys = columns(layout.keys)
    return (
        records_df.groupBy(*keys)
        .agg(
            F.max(F.struct(*columns(order_columns))).alias("_last"),
            F.min("first_seen").alias("_first"),
        )
        .select(*keys, "_last.*", F.col("_first").alias("first_seen"))
        .select(*keys, *columns(layout.attributes), "first_seen", "last_seen")
        .withColumn("is_active", F.col("last_seen") == F.lit(latest_date))
    )


def _deduplicate_exports(exports: DataFrame, layout: ExportLayout) -> DataFrame:
    return keep_greatest(
        select_keyed_rows(exports, layout), [layout.day, *layout.keys], layout.prefer
    )


def _key_window_by_date(layout: ExportLayout) -> WindowSpec:
    return Window.partitionBy(*columns(layout.keys)).orderBy(to_column(layout.day))


def _exclude_incoming_dates(
    periods: DataFrame, dates: Sequence[date], incoming_dates: set[date]
) -> DataFrame:
    """Clip ``periods`` to the intervals not covered by an incoming export."""
    boundaries = [next(run) for _, run in groupby(dates, incoming_dates.__contains__)]
    intervals = [
        interval
        for interval in pairwise([*boundaries, None])
        if interval[0] not in incoming_dates
    ]
    starts, ends = (
        F.lit([interval[i] for interval in intervals]).cast("array<timestamp_ntz>")
        for i in (0, 1)
    )
    exploded_df = periods.select(
        "*", F.inline(F.arrays_zip(starts, ends)).alias("_since", "_until")
    )
    clipped_bounds = {
        "start_dttm": F.greatest("start_dttm", "_since"),
        "end_dttm": F.least("end_dttm", "_until"),
    }
    is_non_empty = F.coalesce(F.col("start_dttm") < F.col("end_dttm"), F.lit(True))
    return (
        exploded_df.withColumns(clipped_bounds)
        .filter(is_non_empty)
        .drop("_since", "_until")
    )


def _merge_adjacent_periods(periods: DataFrame, layout: ExportLayout) -> DataFrame:
    """Merge contiguous periods that have the same key and attributes."""
    keys = columns(layout.keys)
    state = F.struct(*columns(layout.attributes))
    window = Window.partitionBy(*keys).orderBy("start_dttm")
    is_contiguous = F.lag("end_dttm").over(window).eqNullSafe(F.col("start_dttm"))
    starts_new_period = ~(is_contiguous & F.lag(state).over(window).eqNullSafe(state))
    return (
        periods.withColumn("_opened", F.when(starts_new_period, F.col("start_dttm")))
        .withColumn("_opened", F.max("_opened").over(window))
        .groupBy(*keys, "_opened", *columns(layout.attributes))
        .agg(F.max_by("end_dttm", "start_dttm").alias("end_dttm"))
        .withColumnRenamed("_opened", "start_dttm")
        .select(*keys, "start_dttm", "end_dttm", *columns(layout.attributes))
    )


def _with_adjacent_export_dates(
    df: DataFrame, layout: ExportLayout, dates: Sequence[date]
) -> DataFrame:
    """Add the previous and next export dates to each row."""
    dates_df = create_literal_df(
        df.sparkSession,
        list(zip(dates, [None, *dates], [*dates[1:], None])),
        "_export date, _previous_export date, _next_export date",
    )
    return df.join(F.broadcast(dates_df), to_column(layout.day) == F.col("_export"))


def _with_adjacent_export_state(
    df: DataFrame, layout: ExportLayout, dates: Sequence[date]
) -> DataFrame:
    """Add the adjacent export dates, whether each contains the key, and its previous attributes."""
    export_date = to_column(layout.day)
    window = _key_window_by_date(layout)
    previous_seen = F.lag(export_date).over(window)
    next_seen = F.lead(export_date).over(window)
    return _with_adjacent_export_dates(df, layout, dates).withColumns(
        {
            "_before": F.lag(F.struct(*columns(layout.attributes))).over(window),
            "_was_there": F.coalesce(
                previous_seen == F.col("_previous_export"), F.lit(False)
            ),
            "_stays": F.coalesce(next_seen == F.col("_next_export"), F.lit(False)),
        }
    )
