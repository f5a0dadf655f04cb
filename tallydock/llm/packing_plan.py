"""Bin packing over a histogram of item sizes, whose length depends only on the bin capacity.

Bins with identical contents are represented by one :class:`BinPattern` with a count, so the work
does not grow with the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinPattern:
    """``count`` identical bins, with each bin's ``content`` given as ``(size, copies)`` pairs."""

    content: tuple[tuple[int, int], ...]
    count: int

    @property
    def load(self) -> int:
        """The total size of the items in one bin."""
        return sum(size * copies for size, copies in self.content)


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Pack ``counts[size]`` items of each positive size into bins of capacity ``len(counts) - 1``."""
    fixed, remainder = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remainder)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins guaranteed to appear in some optimal packing, and the remaining item counts.

    Implements the reduction of Martello and Toth (1990). A set of up to three items is fixed if
    every other feasible bin containing its first item can be partitioned into subsets that fit
    within its items. Fixing a set only removes alternatives, so it is fixed as many times as the
    counts allow. Passes repeat until no further reduction is found.
    """
    counts, fixed, changed = counts.copy(), [], True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant_items := _find_dominant_items(counts, size)) is not None
            ):
                content = Counter([size, *dominant_items])
                bin_count = min(
                    int(counts[item]) // copies for item, copies in content.items()
                )
                for item, copies in content.items():
                    counts[item] -= bin_count * copies
                fixed.append(BinPattern(tuple(content.items()), bin_count))
                changed = True
    return fixed, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, in decreasing size order, into the fullest bin that can hold it."""
    capacity = len(counts) - 1
    by_residual: dict[int, list[BinPattern]] = defaultdict(list)
    residual_capacities: list[int] = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            if (index := bisect_left(residual_capacities, size)) < len(
                residual_capacities
            ):
                bins = by_residual[residual_capacities.pop(index)].pop()
            else:
                bins = BinPattern((), -(-remaining // (capacity // size)))
            # A bin remains the best fit after receiving an item, so add as many items as fit.
            items_per_bin = (capacity - bins.load) // size
            placed = min(remaining, items_per_bin * bins.count)
            full_bins, extra_items = divmod(placed, items_per_bin)
            new_patterns = (
                BinPattern((*bins.content, (size, items_per_bin)), full_bins),
                BinPattern((*bins.content, (size, extra_items)), int(extra_items > 0)),
                BinPattern(bins.content, bins.count - full_bins - (extra_items > 0)),
            )
            for pattern in new_patterns:
                if pattern.count:
                    by_residual[capacity - pattern.load].append(pattern)
                    insort(residual_capacities, capacity - pattern.load)
            remaining -= placed
    return [
        pattern for residual in sorted(by_residual) for pattern in by_residual[residual]
    ]


def _find_dominant_items(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Return up to two items that form a dominant set with an item of ``size``, or ``None``."""
    residual = len(counts) - 1 - size
    available_counts = counts[: residual + 1].copy()
    available_counts[size : size + 1] -= 1
    sizes = np.flatnonzero(available_counts)
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    # The checks below need at most three items of each size.
    items = np.repeat(sizes, np.minimum(available_counts[sizes], 3))
    max_items = np.count_nonzero(np.cumsum(items[:3]) <= residual)
    if largest == residual or max_items == 1:
        return (largest,)
    if max_items == 3:
        return None
    # Pair each item with the largest later item that fits in the remaining capacity.
    partner_indices = np.searchsorted(items, residual - items, side="right") - 1
    paired_indices = np.flatnonzero(partner_indices > np.arange(len(items)))
    smaller = items[paired_indices]
    larger = items[partner_indices[paired_indices]]
    if largest >= (smaller + larger).max():
        return (largest,)
    # The pair that maximises the smaller item is dominant if it also contains the largest item.
    return (largest, int(smaller[-1])) if larger[-1] == largest else None
