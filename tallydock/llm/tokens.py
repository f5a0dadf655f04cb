"""Document tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across certain boundaries, such as the one before a word's
leading space. Texts are split there, and only fragments missing from the worker's cache are sent to
the library. This produces the same token ids as encoding whole texts, several times faster.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallydock.llm.arrays import to_binary_array, sizes_to_bounds, concat_bytes
from tallydock.llm.hashing import hash_spans
from tallydock.llm.tasks import iter_text_slices
from tallydock.llm.workers import get_or_build_shared

# Encoding of token ids in binary columns: little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_REMEMBERED_BYTES = 16 << 20
_ENCODED_AT_ONCE = 4096

# Bit flags for byte classes. A _SOLID byte cannot start any Unicode whitespace character in UTF-8.
_SPACE = 1
_BREAK = 2
_SOLID = 4
_WORD = 8
_STOP = 16
_KIND_PATTERNS = {
    _SPACE: rb"[ \t\r\n]",
    _BREAK: rb"[\t\r\n]",
    _SOLID: rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]",
    _WORD: rb"[0-9A-Za-z]",
    _STOP: rb"[!-/:-@\[-`{-~]",
}
_KINDS = bytes(
    sum(
        flag
        for flag, pattern in _KIND_PATTERNS.items()
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """Broadcast the tokenizer JSON (a few megabytes), since executors may not have the file."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def get_cached_encoder(tokenizer_json: str) -> Encoder:
    """Return this worker's encoder, whose fragment cache is reused by tasks of the same step."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_build_shared(Encoder, tokenizer_json)


class Encoder:
    """Encodes texts to match the tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(tokenizer_json)
        self._can_cut = _is_standard_byte_level(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._known = _FragmentCache()

    def documents(
        self, batches: Iterator[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc ids, EOS-terminated token ids and bounds for each slice of ``doc_id, text``."""
        for batch in iter_text_slices(batches):
            token_ids, bounds = self.encode(batch["text"])
            ids_with_eos = np.insert(token_ids, bounds[1:], eos_id)
            yield batch["doc_id"], ids_with_eos, bounds + np.arange(len(bounds))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Null texts have no tokens."""
        content, text_bounds = concat_bytes(texts)
        is_boundary = self._borders(content, text_bounds)
        is_boundary[text_bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)
        fragments = to_binary_array(content, fragment_bounds).dictionary_encode()
        encoded = self._known.ids_of(fragments.dictionary, self._encode_anew)
        token_bytes, byte_bounds = concat_bytes(encoded.take(fragments.indices))
        bounds = (
            byte_bounds[np.searchsorted(fragment_bounds, text_bounds)]
            // TOKEN_ID.itemsize
        )
        return np.frombuffer(token_bytes, TOKEN_ID), bounds

    def _borders(self, content: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets 0 to ``len(content)``, marking those no token can span."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if not self._can_cut:
            return is_boundary
        flags = np.frombuffer(content.translate(_KINDS), np.uint8)
        current_flags, next_flags = flags[:-1], flags[1:]
        is_inner_non_space = np.append(flags & _SOLID > 0, False)
        is_inner_non_space[text_bounds] = False
        precedes_non_space = is_inner_non_space[1:-1]
        is_boundary[:-2] = precedes_non_space & (current_flags & _SPACE > 0)
        is_boundary[1:-1] |= precedes_non_space & (current_flags & _BREAK > 0)
        is_boundary[1:-1] |= (current_flags & _WORD > 0) & (next_flags & _STOP > 0)
        # Added tokens are matched first, which changes how the preceding whitespace is split.
        for token in self._added:
            start = -1
            while (start := content.find(token, start + 1)) >= 0:
                is_boundary[max(0, start - 1) : start + len(token)] = False
        return is_boundary

    def _encode_anew(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(fragments), _ENCODED_AT_ONCE):
            batch = fragments[start : start + _ENCODED_AT_ONCE].to_numpy(
                zero_copy_only=False
            )
            texts = [fragment.decode(errors="replace") for fragment in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            bounds = (
                sizes_to_bounds(np.fromiter(map(len, id_lists), np.int64))
                * TOKEN_ID.itemsize
            )
            yield to_binary_array(
                np.fromiter(chain.from_iterable(id_lists), TOKEN_ID), bounds
            )


class _FragmentCache:
    """Array-backed cache of token ids per fragment, looked up by hash and verified byte for byte."""

    def __init__(self) -> None:
        # Row 0 is a sentinel (empty fragment, maximum hash) that keeps every search in bounds.
        self._fragments = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = ~np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._reused = np.zeros(1, bool)

    def ids_of(
        self, fragments: pa.Array, encode: Callable[[pa.Array], Iterator[pa.Array]]
    ) -> pa.Array:
        """Return token ids for the distinct ``fragments``, calling ``encode`` on cache misses."""
        content, bounds = concat_bytes(fragments)
        hashes = hash_spans(content, bounds[:-1], bounds[1:])
        slots = np.searchsorted(self._hashes, hashes)
        rows = self._rows[slots]
        is_hit = pc.equal(self._fragments.take(rows), fragments).to_numpy(
            zero_copy_only=False
        )
        self._reused[rows[is_hit]] = True
        miss_indices = np.flatnonzero(~is_hit)[np.argsort(hashes[~is_hit])]
        rows[miss_indices], misses = len(self._rows) + np.arange(
            len(miss_indices)
        ), fragments.take(miss_indices)
        self._ids = pa.concat_arrays([self._ids, *encode(misses)])
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._hashes = np.insert(
            self._hashes, slots[miss_indices], hashes[miss_indices]
        )
        self._rows = np.insert(self._rows, slots[miss_indices], rows[miss_indices])
        self._reused = np.pad(self._reused, (0, len(miss_indices)))
        token_ids = self._ids.take(rows)
        if self._fragments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_unused()
        return token_ids

    def _forget_unused(self) -> None:
        """Evict fragments that have had no cache hit since the last eviction."""
        keep_mask = np.append(True, self._reused[1:])
        slot_mask = keep_mask[self._rows]
        row_mapping = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._rows = (
            self._hashes[slot_mask],
            row_mapping[self._rows[slot_mask]],
        )
        self._fragments, self._ids = self._fragments.filter(
            keep_mask
        ), self._ids.filter(keep_mask)
        self._reused = np.zeros(len(self._rows), bool)


def _is_standard_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits unmodified text with the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
