"""Tests for substring deduplication (removal of repeated passages)."""

import hashlib
import random

import numpy as np
import pytest

from tallydock.llm import substrings
from tallydock.llm.queries import repeated_passages
from tallydock.llm.substrings import remove_repeats
from tallydock.session import configured
from tests.llm.brute_force import spaced_words, remove_repeated_ngrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    documents,
    generate_random_words,
    load_sample_texts,
)
from tests.support import LARGE_TABLE_CONF


def test_report_matches_brute_force(spark, tmp_path):
    texts = load_sample_texts() | dict(enumerate(EDGE_CASE_TEXTS * 2, start=-50))
    expected = {}
    for doc_id, retained_words in remove_repeated_ngrams(texts).items():
        n_words = len(spaced_words(texts[doc_id]))
        digest = hashlib.sha256(" ".join(retained_words).encode())
        expected[doc_id] = n_words, n_words - len(retained_words), digest.hexdigest()
    input_dir = write_input_tables(tmp_path, documents=documents(spark, texts.items()))
    report_df = repeated_passages(spark, input_dir)
    assert collect_by_id(report_df, "n_words", "n_removed", "kept_sha256") == expected


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (7, 3), (12, 2)])
def test_removes_random_repeats_for_any_window_size(spark, window, vocabulary):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(generate_random_words(rng, rng.randrange(90), vocabulary))
        for doc_id in range(60)
    }
    deduplicated = collect_by_id(
        remove_repeats(documents(spark, texts.items()), window), "text"
    )
    assert {
        doc_id: text.split() for doc_id, (text,) in deduplicated.items()
    } == remove_repeated_ngrams(texts, window)


def test_removes_only_repeats_of_at_least_twenty_words_at_any_offset(spark):
    rng, doc_words = random.Random(6), []
    for length in (19, 20, 21, 55):
        for prefix_length in range(11):
            passage = generate_random_words(rng, length)
            doc_words += [
                generate_random_words(rng, prefix_length) + passage,
                generate_random_words(rng, rng.randrange(11)) + passage,
            ]
    shared_passage = generate_random_words(rng, 30)
    doc_words += [
        generate_random_words(rng, offset)
        + shared_passage
        + generate_random_words(rng, 3)
        for offset in range(50)
    ]
    doc_words.append(
        generate_random_words(rng, 700_000) + shared_passage + ["again"] * 70_000
    )
    texts = dict(zip(rng.sample(range(1000), len(doc_words)), map(" ".join, doc_words)))
    with configured(spark, LARGE_TABLE_CONF):
        deduplicated = collect_by_id(
            remove_repeats(documents(spark, texts.items())), "text"
        )
    assert {
        doc_id: text.split() for doc_id, (text,) in deduplicated.items()
    } == remove_repeated_ngrams(texts)


def test_two_stage_shuffle_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_MAX_DIRECT_TASKS", 4)
    texts = load_sample_texts() | dict(enumerate(EDGE_CASE_TEXTS * 2, start=-50))
    with configured(spark, {"spark.sql.shuffle.partitions": 11}):
        deduplicated = collect_by_id(
            remove_repeats(documents(spark, texts.items())), "text"
        )
    assert {
        doc_id: spaced_words(text) for doc_id, (text,) in deduplicated.items()
    } == remove_repeated_ngrams(texts)


def test_duplicate_shards_are_batched_and_routed_to_different_intermediate_tasks():
    task_ids = np.random.default_rng(8).integers(1_000_000, size=50_000)
    destinations = []
    for doc_id in range(5):
        occurrences = substrings._Occurrences(
            task_ids, np.full(len(task_ids), doc_id), np.arange(len(task_ids))
        )
        destinations += [
            row[0]
            for row in substrings._pack_occurrences(
                occurrences, task_ids, 1000, with_keys=True
            )
        ]
    assert len(destinations) == 5000 and len(set(destinations)) > 4950


def test_preserves_whitespace_in_retained_text(spark):
    texts = {
        1: " a b\nc ",
        2: "Title\n\na  b c\td,\né",
        3: "\na b c\n",
        4: None,
        5: "A b c",
    }
    deduplicated = collect_by_id(
        remove_repeats(documents(spark, texts.items()), window=3), "text", "repeats"
    )
    assert {
        doc_id: (text, list(map(tuple, spans)))
        for doc_id, (text, spans) in deduplicated.items()
    } == {
        1: (" a b\nc ", []),
        2: ("Title\n\nd,\né", [(1, 4)]),
        3: ("", [(0, 3)]),
        4: (None, []),
        5: ("A b c", []),
    }
