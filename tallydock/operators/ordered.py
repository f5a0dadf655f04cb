"""Skew-aware window functions that avoid sorting all rows of a key in one task.

A regular window sends all rows of a key to one task. :class:`KeyOrder` range-partitions each hot
key into slices by its sort order and evaluates the window within each slice. One summary row per
slice then propagates the window state across slice boundaries. Without hot keys, the plan is a
regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tallydock.functions.columns import Field, to_column, columns, sort_key
from tallydock.skew import (
    SHARES_PER_TASK,
    join_skew_metadata,
    to_literal_relation,
    sample_for_skew,
)
from tallydock.sources.folders import materialize


@dataclass(frozen=True)
class _SliceWindows:
    """Window specs over one key's slice summaries. The ordered frames end at the adjacent slice."""

    earlier: WindowSpec
    later: WindowSpec
    every: WindowSpec


@dataclass(frozen=True)
class SlicedWindowColumn:
    """A window expression and the steps that reproduce it when a key is split into slices.

    ``local`` evaluates it within one slice or unsliced key. ``summary`` aggregates one slice, given
    each row's sort position. ``carry`` derives a value from the summaries of other slices, and
    ``stitch`` combines that value with ``local``.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, _SliceWindows], Column]
    stitch: Callable[[Column, Column, WindowSpec], Column]


def lead_value(field: Field) -> SlicedWindowColumn:
    """Return the value from the next row, or null for the last row."""
    return _build_offset_column(
        to_column(field), F.lead, F.min, lambda windows: windows.later
    )


def lag_value(field: Field) -> SlicedWindowColumn:
    """Return the value from the previous row, or null for the first row."""
    return _build_offset_column(
        to_column(field), F.lag, F.max, lambda windows: windows.earlier
    )


def running_sum(field: Field) -> SlicedWindowColumn:
    """Return the sum up to and including the current row. ``field`` must not contain nulls."""
    return _build_cumulative_column(
        to_column(field), F.sum, lambda local, carry: local + F.zeroifnull(carry)
    )


def running_max(field: Field) -> SlicedWindowColumn:
    """Return the maximum value up to and including the current row."""
    return _build_cumulative_column(to_column(field), F.max, F.greatest)


def running_min(field: Field) -> SlicedWindowColumn:
    """Return the minimum value up to and including the current row."""
    return _build_cumulative_column(to_column(field), F.min, F.least)


def overall_max(field: Field) -> SlicedWindowColumn:
    """Return the maximum value across all rows of the key."""
    value = to_column(field)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowColumn(
        local=lambda window: F.max(value).over(window.rowsBetween(*full_frame)),
        summary=lambda position: F.max(value),
        carry=lambda summary, windows: F.max(summary).over(windows.every),
        stitch=lambda local, carry, window: F.greatest(local, carry),
    )


@dataclass(frozen=True)
class KeyOrder:
    """An ascending, nulls-first sort order within each key. Null keys form one group.

    ``has_heavy_ties`` indicates that more rows tie on ``order`` than a slice should hold. No slice
    boundary can separate tied rows, so the caller should aggregate them first.
    """

    keys: Sequence[str]
    order: Sequence[Field]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_heavy_ties: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Field]
    ) -> KeyOrder:
        """Choose slice boundaries that balance ``df``, valid for any table with the same columns."""
        sample = sample_for_skew(
            df.select(*columns(keys), sort_key(order).alias("_position"))
        )
        if sample is None:
            return cls(keys, order)
        rank = F.row_number().over(
            Window.partitionBy(*columns(keys)).orderBy("_position")
        )
        boundaries = to_literal_relation(
            sample.rows.withColumn("_rank", rank)
            .filter(F.col("_rank") % sample.per_share == 0)
            .groupBy(*columns(keys))
            .agg(
                F.sort_array(F.collect_set("_position")).alias("_cuts"),
                F.count("*").alias("_n"),
            )
            .filter(F.col("_n") >= SHARES_PER_TASK)
        )
        if boundaries is None:
            return cls(keys, order)
        boundary_counts = boundaries.select(F.size("_cuts"), "_n").collect()
        max_boundaries = max(n_distinct for n_distinct, _ in boundary_counts)
        has_heavy_ties = any(
            n_distinct < n_total for n_distinct, n_total in boundary_counts
        )
        return cls(keys, order, boundaries.drop("_n"), max_boundaries, has_heavy_ties)

    def group(self, df: DataFrame, *fields: Field) -> GroupedData:
        """Group by the keys and ``fields``. Without hot keys, a later scan reuses the shuffle."""
        if self.cuts is None:
            df = df.repartition(*columns(self.keys))
        return df.groupBy(*columns([*self.keys, *fields]))

    def scan(
        self,
        df: DataFrame,
        has_values: Column | None = None,
        **specs: SlicedWindowColumn,
    ) -> DataFrame:
        """Add the window columns defined by ``specs`` to ``df``.

        If only some rows contribute to those columns, pass that predicate as ``has_values`` to
        exclude the other rows from the slice summaries.
        """
        if self.cuts is None:
            window = self._window(self.keys)
            return df.withColumns(
                {name: spec.local(window) for name, spec in specs.items()}
            )
        slice_keys = [*self.keys, "_slice"]
        window = self._window(slice_keys)
        summary_input = df if has_values is None else df.filter(has_values)
        carry_names = {name: f"_carried_{index}" for index, name in enumerate(specs)}
        carry_df = self._carries(
            summary_input, {carry_names[name]: spec for name, spec in specs.items()}
        )
        result_cols = {
            name: spec.stitch(spec.local(window), F.col(carry_names[name]), window)
            for name, spec in specs.items()
        }
        # Join after repartitioning so the carry columns are not shuffled.
        sliced = self._sliced(join_skew_metadata(df, self.cuts, self.keys))
        return (
            join_skew_metadata(
                sliced.repartition(*columns(slice_keys)), carry_df, slice_keys
            )
            .withColumns(result_cols)
            .drop("_slice", *carry_names.values())
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input to :meth:`scan` if the scan will read it twice."""
        return df if self.cuts is None else materialize(df, "scan")

    def _window(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*columns(keys)).orderBy(*columns(self.order))

    def _sliced(self, with_boundaries: DataFrame) -> DataFrame:
        """Replace ``_cuts`` with ``_slice``, the number of boundaries at or before the row.

        ``_slice`` is null for keys that are not sliced.
        """
        slice_id = F.col("_slice")
        df = with_boundaries.withColumns(
            {
                "_position": sort_key(self.order),
                "_slice": F.when(F.col("_cuts").isNotNull(), 0),
            }
        )
        # Unroll the binary search into projections so it stays in whole-stage codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            reached_boundary = F.get("_cuts", slice_id + (step - 1)) <= F.col(
                "_position"
            )
            df = df.withColumn(
                "_slice", F.when(reached_boundary, slice_id + step).otherwise(slice_id)
            )
        return df.drop("_cuts", "_position")

    def _carries(
        self, df: DataFrame, specs: dict[str, SlicedWindowColumn]
    ) -> DataFrame:
        """Return one row per slice, including empty slices, with values carried from the others."""
        keys = columns(self.keys)
        position = sort_key(self.order)
        summaries = (
            self._sliced(
                join_skew_metadata(df, self.cuts, self.keys).filter(
                    F.col("_cuts").isNotNull()
                )
            )
            .groupBy(*keys, "_slice")
            .agg(*(spec.summary(position).alias(name) for name, spec in specs.items()))
        )
        slice_ids = F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_slice")
        by_key = Window.partitionBy(*keys)
        preceding_frame = (Window.unboundedPreceding, -1)
        windows = _SliceWindows(
            earlier=by_key.orderBy("_slice").rowsBetween(*preceding_frame),
            later=by_key.orderBy(F.desc("_slice")).rowsBetween(*preceding_frame),
            every=by_key,
        )
        all_slices = join_skew_metadata(
            self.cuts.select(*keys, slice_ids), summaries, [*self.keys, "_slice"]
        )
        return all_slices.withColumns(
            {name: spec.carry(F.col(name), windows) for name, spec in specs.items()}
        )


def _build_offset_column(
    value: Column,
    offset_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column], Column],
    select_window: Callable[[_SliceWindows], WindowSpec],
) -> SlicedWindowColumn:
    def fill_boundary_row(local: Column, carry: Column, window: WindowSpec) -> Column:
        is_boundary_row = offset_fn(F.lit(True)).over(window).isNull()
        return F.when(is_boundary_row, carry).otherwise(local)

    return SlicedWindowColumn(
        local=lambda window: offset_fn(value).over(window),
        summary=lambda position: boundary_agg(
            F.struct(position.alias("position"), value.alias("value"))
        ),
        carry=lambda summary, windows: F.last(summary, ignorenulls=True).over(
            select_window(windows)
        )["value"],
        stitch=fill_boundary_row,
    )


def _build_cumulative_column(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowColumn:
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    return SlicedWindowColumn(
        local=lambda window: aggregate(value).over(
            window.rowsBetween(*cumulative_frame)
        ),
        summary=lambda position: aggregate(value),
        carry=lambda summary, windows: aggregate(summary).over(windows.earlier),
        stitch=lambda local, carry, window: combine(local, carry),
    )
