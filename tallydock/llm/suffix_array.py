"""A word-level suffix array for finding maximal exact matches in one shard of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallydock.llm.arrays import sizes_to_bounds, expand_ranges, is_run_start
from tallydock.llm.tasks import split_by_weight
from tallydock.llm.words import Words

_WORD_BIT = np.uint64(1 << 63)
_OCCURRENCE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class SymbolSequence:
    """Texts concatenated into one sequence of word hashes, each ending in a unique separator."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, first_separator: int = 0) -> SymbolSequence:
        """Concatenate the texts. Sequences that will be compared must use disjoint separators."""
        separators = first_separator + np.arange(len(words.counts), dtype=np.uint64)
        values = np.insert(words.hashes | _WORD_BIT, words.bounds[1:], separators)
        return cls(values, sizes_to_bounds(words.counts + 1))


@dataclass(frozen=True)
class MaximalMatches:
    """Exact matches between a query and the indexed sequence that cannot be extended."""

    query_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class SuffixArray:
    """A suffix array over a :class:`SymbolSequence`. ``order`` holds the sorted suffixes' starts."""

    def __init__(self, symbols: np.ndarray) -> None:
        """Sort by prefix doubling. Each pass sorts only the suffixes that are still tied."""
        self._symbols = symbols
        self.order = np.argsort(symbols)
        size, prefix_length = len(symbols), 1
        ranks = np.empty(size, np.int64)
        slots = np.arange(size)
        suffixes, keys = self.order, symbols[self.order]
        while len(slots):
            is_first = is_run_start(keys)
            ranks[suffixes] = np.maximum.accumulate(slots * is_first)
            tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
            slots, suffixes = slots[tied], suffixes[tied]
            keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
            key_order = np.argsort(keys)
            suffixes = suffixes[key_order]
            keys = keys[key_order]
            prefix_length = 2 * prefix_length
            self.order[slots] = suffixes

    def search(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each ``query[start:start + length]``, return the ``order`` range with that prefix."""
        first_symbols = self._symbols[self.order]
        low, high = (
            np.searchsorted(first_symbols, query[starts], side)
            for side in ("left", "right")
        )
        active = np.arange(len(starts))
        for depth in range(1, lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
            targets = query[starts[active] + depth]
            low[active] = self._bisect(
                low[active], high[active], depth, targets, np.less
            )
            high[active] = self._bisect(
                low[active], high[active], depth, targets, np.less_equal
            )
        return low, high

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> MaximalMatches:
        """Return the maximal match containing each occurrence of the query's windows.

        ``starts`` and ``lengths`` must cover all windows of each query text. A match is a run of
        occurrences consecutive in both sequences, so only the first and last of each run are kept.
        """
        low, high = self.search(query, starts, lengths)
        matched = np.flatnonzero(high > low)
        start_chunks = [np.zeros((2, 0), np.int64)]
        end_chunks = [np.zeros((2, 0), np.int64)]
        for begin, end in split_by_weight(
            (high - low)[matched], _OCCURRENCE_BATCH_SIZE
        ):
            windows = matched[begin:end]
            counts = high[windows] - low[windows]
            positions = self.order[expand_ranges(low[windows], counts)]
            pairs = np.stack([np.repeat(starts[windows], counts), positions])
            end_pairs = pairs + np.repeat(lengths[windows], counts)
            # Index -1 wraps around to a separator, which never matches.
            start_chunks.append(
                pairs[:, query[pairs[0] - 1] != self._symbols[pairs[1] - 1]]
            )
            end_chunks.append(
                end_pairs[:, query[end_pairs[0]] != self._symbols[end_pairs[1]]]
            )
        match_starts = _sort_by_diagonal(start_chunks)
        match_ends = _sort_by_diagonal(end_chunks)
        return MaximalMatches(
            match_starts[0], match_starts[1], match_ends[1] - match_starts[1]
        )

    def _bisect(
        self,
        low: np.ndarray,
        high: np.ndarray,
        depth: int,
        targets: np.ndarray,
        compare: np.ufunc,
    ) -> np.ndarray:
        """Find each range's first suffix where ``compare(symbol, target)`` fails at ``depth``."""
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            go_right = compare(
                self._symbols[self.order[middle] + depth], targets[active]
            )
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
            active = active[low[active] < high[active]]
        return low


def _sort_by_diagonal(chunks: list[np.ndarray]) -> np.ndarray:
    pairs = np.concatenate(chunks, axis=1)
    return pairs[:, np.lexsort((pairs[0], pairs[1] - pairs[0]))]
