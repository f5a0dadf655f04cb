"""Tests for near-duplicate document detection."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallydock.llm import minhash
from tallydock.llm.minhash import (
    MinHash,
    find_near_duplicate_groups,
    shingle_hashes,
    compute_signatures,
)
from tallydock.llm.queries import near_duplicate_documents
from tallydock.session import configured
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_random_words,
    load_sample_texts,
)
from tests.support import LARGE_TABLE_CONF, data_dir

_RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def _generate_near_duplicates(rng):
    """Generate a corpus of near-duplicate texts, keyed by document id.

    Includes exact duplicates, a tree and a chain of edits, texts that share a passage, and pairs on
    both sides of the 0.75 Jaccard similarity threshold.
    """
    tree = [generate_random_words(rng, 100)]
    chain = [generate_random_words(rng, 100)]
    passage = generate_random_words(rng, 60)
    for _ in range(80):
        tree.append(replace_random_words(rng, rng.choice(tree), rng.randint(1, 4)))
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    shared_passage_docs = [
        passage + generate_random_words(rng, rng.randrange(4, 60)) for _ in range(60)
    ]
    at_threshold = generate_random_words(rng, 104)
    below_threshold = generate_random_words(rng, 104)
    long_doc = generate_random_words(rng, 200_000)
    edge_cases = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        long_doc,
        replace_random_words(rng, long_doc, 900),
    ]
    texts = [
        " ".join(words)
        for words in (*tree, *chain, *shared_passage_docs, *edge_cases, *[tree[5]] * 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B  c ",
        "a b",
        "again " * 5,
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_groups_match_brute_force(spark):
    actual = collect_by_id(
        near_duplicate_documents(spark, data_dir("sf0.01")), *_RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicates(load_sample_texts())


def test_skewed_buckets_with_small_tiles_match_brute_force(spark):
    texts = _generate_near_duplicates(random.Random(2))
    with configured(spark, LARGE_TABLE_CONF):
        groups = find_near_duplicate_groups(
            documents(spark, texts.items()), MinHash(tile_shingles=900)
        )
    assert collect_by_id(groups, *_RESULT_COLUMNS) == brute_force.find_near_duplicates(
        texts
    )


def test_finds_near_duplicates_dissimilar_to_bucket_representative(spark, monkeypatch):
    original_sketch = minhash._sketch
    rng = random.Random(3)
    single_bucket = {"buckets": F.array(F.lit(0).cast("long"))}
    monkeypatch.setattr(
        minhash,
        "_sketch",
        lambda *args: original_sketch(*args).withColumns(single_bucket),
    )
    originals = [generate_random_words(rng, 80) for _ in range(12)]
    words = [
        *originals,
        *(replace_random_words(rng, original, 1) for original in originals[1:]),
    ]
    texts = dict(enumerate(map(" ".join, words)))
    groups = find_near_duplicate_groups(
        documents(spark, texts.items()), MinHash(tile_shingles=400)
    )
    assert collect_by_id(groups, *_RESULT_COLUMNS) == brute_force.find_near_duplicates(
        texts
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    rng, texts = random.Random(size), []
    for _ in range(100):
        words = generate_random_words(rng, size, vocabulary=10**12)
        texts += [" ".join(words), " ".join(words[: size * 3 // 4])]
    shingles, offsets = shingle_hashes(pa.array(texts), 1)
    signatures = compute_signatures(shingles, offsets, 200)
    assert np.isin(signatures[0], shingles[: offsets[1]]).all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.015
    )
