"""Tests for best-fit sequence packing with dominance reduction."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm.packing import build_sequences, tokenize_into_pieces, pack_pieces
from tallydock.llm.packing_plan import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from tallydock.llm.queries import default_tokenizer, packed_sequences
from tallydock.llm.tokens import TOKEN_ID
from tallydock.sources.literals import create_literal_df
from tests.llm.brute_force import token_ids
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import data_dir

_CAPACITY = 40


def _build_size_histogram(sizes, capacity=_CAPACITY):
    return np.bincount(np.array(sizes, int), minlength=capacity + 1)


def _count_bins(patterns):
    return sum(pattern.count for pattern in patterns)


@cache
def _brute_force_min_bins(sizes, loads=()):
    if not sizes:
        return len(loads)
    candidates = [(*loads, sizes[0])] + [
        (*loads[:index], load + sizes[0], *loads[index + 1 :])
        for index, load in enumerate(loads)
        if load + sizes[0] <= _CAPACITY
    ]
    return min(
        _brute_force_min_bins(sizes[1:], tuple(sorted(candidate)))
        for candidate in candidates
    )


@given(st.lists(st.integers(1, _CAPACITY) | st.integers(8, 22), max_size=9))
@settings(deadline=None, database=None, max_examples=300)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(_build_size_histogram(sizes))
    remaining_sizes = tuple(
        np.repeat(np.arange(_CAPACITY + 1), remaining_counts)[::-1].tolist()
    )
    assert _count_bins(fixed_patterns) + _brute_force_min_bins(
        remaining_sizes
    ) == _brute_force_min_bins(tuple(sorted(sizes)[::-1]))


@given(st.lists(st.integers(1, _CAPACITY) | st.sampled_from([3, 7, 21]), max_size=150))
@settings(deadline=None, database=None)
def test_best_fit_matches_reference_and_plan_covers_all_items(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= _CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    best_fit = best_fit_decreasing(_build_size_histogram(sizes))
    assert sorted(bins.load for bins in best_fit for _ in range(bins.count)) == sorted(
        loads
    )
    planned_counts = Counter()
    for pattern in plan_bins(_build_size_histogram(sizes)):
        assert 0 < pattern.load <= _CAPACITY
        for size, copies in pattern.content:
            planned_counts[size] += copies * pattern.count
    assert planned_counts == Counter(sizes)


def test_dominance_reduction_fixes_dominant_sets_at_any_scale():
    sizes = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    fixed_patterns, remaining_counts = reduce_by_dominance(
        _build_size_histogram(sizes, capacity=100) * 10**10
    )
    assert fixed_patterns[:2] == [
        BinPattern(((99, 1),), 10**10),
        BinPattern(((94, 1), (6, 1)), 10**10),
    ]
    assert not remaining_counts[[99, 94, 6]].any()
    triple_patterns, _ = reduce_by_dominance(
        _build_size_histogram([44, 28, 27, 20], capacity=100)
    )
    assert triple_patterns[0] == BinPattern(((44, 1), (28, 1), (27, 1)), 1)


def test_sample_packing_covers_all_tokens_and_fills_sequences(spark):
    rows = packed_sequences(spark, data_dir("sf0.01")).collect()
    expected, total_tokens = [], 0
    for doc_id, text in load_sample_texts().items():
        ids = np.array(token_ids(text), TOKEN_ID)
        total_tokens += len(ids)
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 2048
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and len(seq_lengths) <= 1.005 * total_tokens / 2048 + 1
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "very long " * 20_000]),
        (None, "no id"),
        (3, "x"),
        (3, "x"),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), default_tokenizer(), capacity=16
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS first", "3 AS row"), 16
    )
    assert packed_df.columns == [
        *pieces_df.columns,
        "first",
        "row",
        "sequence_id",
        "offset",
    ]
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for sequence in build_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID)
        assert len(ids) == sum(sequence.lengths) <= 16
        for doc_id, piece_tokens in zip(
            sequence.doc_ids, np.split(ids, np.cumsum(sequence.lengths))
        ):
            actual[doc_id][tuple(piece_tokens)] += 1
    for doc_id, text in rows:
        ids = token_ids(text)
        for end in range(len(ids), 0, -16):
            expected[doc_id][tuple(ids[max(0, end - 16) : end])] += 1
    assert actual == expected


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = create_literal_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(pieces_df, capacity=16)
