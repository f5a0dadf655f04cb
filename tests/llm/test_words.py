"""Test word splitting, hashing and token IDs against plain Python and the tokenizers library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallydock.llm import tokens
from tallydock.llm.hashing import SortedHashes, mix64
from tallydock.llm.queries import default_tokenizer
from tallydock.llm.words import ALPHANUMERIC, NON_SPACE, split_words
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, load_sample_texts

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00 \u0085 　 ",
    "  ",
    "\n\n",
    "a",
    "Zz",
    "7",
    "é",
    "я",
    "語",
    "🙂",
    "«",
    "'s",
    "'",
    "ll",
    ".",
    "!?",
    "_",
    "<|endoftext|>",
    "<|",
    "long" * 15,
]
_TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join)
)


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(_TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_split_words_matches_reference_and_hashes_are_one_to_one(texts):
    sliced_texts = pa.array(["before", *texts], pa.string())[1:]
    for words, reference_split in (
        (split_words(sliced_texts, NON_SPACE), brute_force.spaced_words),
        (split_words(sliced_texts, ALPHANUMERIC, lower=True), brute_force.plain_words),
    ):
        actual = [
            words.content[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert [actual[a:b] for a, b in pairwise(words.bounds)] == list(
            map(reference_split, texts)
        )
        assert (
            len(set(zip(actual, words.hashes)))
            == len(set(actual))
            == len(set(words.hashes))
        )


def test_sorted_hashes_lookup_returns_index_or_missing_sentinel():
    present = np.sort(mix64(np.arange(1000)))
    absent = mix64(np.arange(1000, 3000))
    boundary_values = np.array([0, 2**64 - 1], np.uint64)
    assert SortedHashes(present).find(present).tolist() == list(range(1000))
    assert set(SortedHashes(present).find(np.append(absent, boundary_values))) == {1000}
    assert set(SortedHashes(present[:0]).find(present)) == {0}


@given(texts=_TEXTS_STRATEGY)
@settings(deadline=None, database=None, max_examples=600)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    assert _encode_texts(encoder, texts) == [
        brute_force.token_ids(text)[:-1] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1500)
    for text in [*EDGE_CASE_TEXTS, *load_sample_texts("sf0.001").values()]:
        assert _encode_texts(encoder, [text]) == [brute_force.token_ids(text)[:-1]]


def test_hash_collisions_do_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(
        tokens, "hash_spans", lambda content, starts, ends: mix64(ends - starts)
    )
    for text in ["one two six", "six ten one", *EDGE_CASE_TEXTS]:
        assert _encode_texts(encoder, [text]) == [brute_force.token_ids(text)[:-1]]


def test_fragment_cache_memory_is_bounded(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    baseline_bytes = pa.total_allocated_bytes()
    for start in range(0, 30_000, 500):
        _encode_texts(
            encoder, [" ".join(f"w{index}" for index in range(start, start + 1000))]
        )
    assert pa.total_allocated_bytes() - baseline_bytes < 200_000


def test_tokenizer_with_normalizer_encodes_full_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    assert json.loads(tokenizer_json)["normalizer"]
    texts = ["Two  Words,\nand MORE.", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert _encode_texts(tokens.Encoder(tokenizer_json), texts) == expected
