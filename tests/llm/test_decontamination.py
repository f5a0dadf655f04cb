"""Tests for benchmark decontamination."""

import hashlib
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.llm.decontamination import find_contamination
from tallydock.llm.queries import benchmark_contamination
from tallydock.llm.suffix_array import SuffixArray, SymbolSequence
from tallydock.llm.words import NON_SPACE, split_words
from tallydock.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_words,
    load_sample_rows,
    load_sample_texts,
)
from tests.support import data_dir

_RESULT_COLUMNS = "n_words", "n_hit", "hit_spans", "matches", "contaminated"


def _run_contamination_check(spark, texts, items, **options):
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    return collect_by_id(
        find_contamination(documents(spark, texts.items()), benchmark, **options),
        *_RESULT_COLUMNS,
    )


@given(st.lists(st.text("ab", max_size=40).map(" ".join), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(texts):
    symbols = SymbolSequence.of(split_words(pa.array(texts), NON_SPACE)).values
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:].tolist())
    assert SuffixArray(symbols).order.tolist() == expected


def test_sample_report_matches_brute_force(spark):
    items = [(row["item_id"], row["text"]) for row in load_sample_rows("benchmark")]
    expected = {}
    for doc_id, (word_count, hits, item_ids) in brute_force.contamination(
        load_sample_texts(), items
    ).items():
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected[doc_id] = (
            word_count,
            len(hits),
            len(item_ids),
            digest,
            bool(hits) and 20 * len(hits) >= word_count,
        )
    report = benchmark_contamination(spark, data_dir("sf0.01"))
    assert collect_by_id(report, *report.columns[1:6]) == expected
    assert any(row[-1] for row in expected.values())


def test_dense_overlaps_match_brute_force_regardless_of_block_size(spark):
    rng = random.Random(4)
    items = [
        (rng.randrange(12), " ".join(generate_random_words(rng, size, 3)))
        for size in range(3, 20)
    ]
    items += [
        (None, "x"),
        (20, None),
        (21, "..."),
        (22, "Again, " * 30),
        (22, "Again, " * 30),
    ]
    random_texts = [" ".join(generate_random_words(rng, size, 3)) for size in range(60)]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *random_texts, *random_texts[-3:]]))
    single_block_result = _run_contamination_check(spark, texts, items, window=6)
    for doc_id, (word_count, hits, item_ids) in brute_force.contamination(
        texts, items, 6
    ).items():
        n_words, n_hit, spans, matches, _ = single_block_result[doc_id]
        assert (n_words, n_hit) == (word_count, len(hits))
        assert {
            position for start, end in spans for position in range(start, end)
        } == hits
        assert [match.item_id for match in matches] == sorted(
            item_ids, key=lambda item_id: item_id or ""
        )
    assert (
        _run_contamination_check(spark, texts, items, window=6, block_bytes=500)
        == single_block_result
    )


def test_locates_longest_match_and_flags_five_percent_overlap(spark):
    rng = random.Random(5)
    item = generate_random_words(rng, 50)
    words_by_id = {
        1: item[:14] + ["gap"] + item[10:40] + ["gap"],
        2: item[:13] + generate_random_words(rng, 247),
        3: item[:13] + generate_random_words(rng, 248),
        4: item[:12],
        5: generate_random_words(rng, 400_000) + item,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    actual = _run_contamination_check(spark, texts, [(7, " ".join(item))])
    assert [tuple(match) for match in actual[1][3]] == [("7", 30, 15, 10)]
    assert [tuple(match) for match in actual[5][3]] == [("7", 50, 400_000, 0)]
    assert [actual[doc_id][-1] for doc_id in words_by_id] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert _run_contamination_check(spark, {1: "two words"}, []) == {
        1: (2, 0, [], [], False)
    }
