"""Vectorized word splitting over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import concat_bytes
from tallydock.llm.hashing import hash_spans


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables for word bytes: either everything except ASCII whitespace, or ASCII letters and
# digits plus all non-ASCII bytes.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``content[starts[i]:ends[i]]``. Text ``t`` covers the word range
    ``bounds[t]:bounds[t + 1]`` and the byte range ``byte_bounds[t]:byte_bounds[t + 1]``.
    """

    content: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.content, self.starts, self.ends)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array, word_bytes: bytes, lower: bool = False) -> Words:
    """Find maximal runs of ``word_bytes``. ``lower`` lowercases ASCII only. Nulls have no words."""
    content, byte_bounds = concat_bytes(texts)
    is_word_byte = np.frombuffer(content.translate(word_bytes), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[byte_bounds] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    bounds = np.searchsorted(starts, byte_bounds)
    return Words(
        content.lower() if lower else content, byte_bounds, starts, ends, bounds
    )
