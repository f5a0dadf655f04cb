"""Character n-gram models with interpolated Kneser-Ney smoothing, backed by sorted hash arrays.

Each n-gram packs four 16-bit symbols into one integer, with the predicted symbol in the lowest
bits. Masking therefore extracts its lower-order suffixes, and a right shift extracts its context.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import sizes_to_bounds
from tallydock.llm.hashing import SortedHashes, mix64

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT_RANGE = 0.1, 0.9

_BLANK = ord(" ")
_GRAMS_AT_ONCE = 1 << 21

# There are no letters above this code point. Letters beyond 16 bits map into the surrogate range.
_LAST_LETTERS = 0x34000
_SURROGATES = range(0xD800, 0xE000)


def iter_ngram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams, one ending at each symbol, with the text offsets within each block.

    Letters and marks are lowercased, and each run of other characters collapses to one space. Each
    text starts after a space and ends with one. A text with no letters or marks has no n-grams.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    padded = [f"{' ' * (ORDER - 1)}{text.decode(errors='replace')} " for text in raw]
    starts = sizes_to_bounds(np.array([len(text) for text in padded], np.int64))[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    symbols = _build_symbol_table()[np.minimum(code_points, _LAST_LETTERS)]
    # Pad with zeros so that n-grams never cross a text boundary.
    symbols[starts[:, None] + np.arange(ORDER - 2)] = 0
    is_blank = symbols == _BLANK
    symbols = symbols[~(is_blank & np.roll(is_blank, 1))]
    starts = np.flatnonzero(symbols == 0)[:: ORDER - 2]
    is_target = np.ones(len(symbols), bool)
    is_target[starts[:, None] + np.arange(ORDER - 1)] = False
    bounds = np.append(starts, len(symbols)) - (ORDER - 1) * np.arange(len(starts) + 1)
    for start in range(ORDER - 1, len(symbols), _GRAMS_AT_ONCE):
        block = symbols[start - ORDER + 1 : start + _GRAMS_AT_ONCE].astype(">u2")
        ngrams = np.ndarray(len(block) - ORDER + 1, ">u8", block, strides=2).astype(
            np.uint64
        )
        ngrams = ngrams[is_target[start : start + _GRAMS_AT_ONCE]]
        yield ngrams, np.clip(bounds, 0, len(ngrams))
        bounds = bounds - len(ngrams)


@dataclass(frozen=True)
class _NgramLevel:
    """Discounted probabilities (``shares``) and backoff weights (``leftovers``) for one order.

    Each array has one extra entry, used for unseen n-grams and unseen contexts respectively.
    """

    grams: SortedHashes
    shares: np.ndarray
    contexts: SortedHashes
    leftovers: np.ndarray


class CharacterModel:
    """A 4-gram model of the probability of a symbol given the previous three."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Fit the model from distinct n-grams and their counts.

        Lower orders use continuation counts (distinct preceding symbols) instead of raw counts.
        """
        self._levels = []
        for length in range(ORDER, 0, -1):
            self._levels.insert(0, _estimate_level(ngrams, counts))
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, length - 1), return_counts=True
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal (``-log2`` probability) of each n-gram's last symbol."""
        probabilities = np.full(len(ngrams), 0.5**SYMBOL_BITS)
        for length, level in enumerate(self._levels, start=1):
            suffixes = _ngram_suffix(ngrams, length)
            probabilities *= level.leftovers[
                level.contexts.find(mix64(_ngram_context(suffixes)))
            ]
            probabilities += level.shares[level.grams.find(mix64(suffixes))]
        return -np.log2(probabilities)


def _estimate_level(ngrams: np.ndarray, counts: np.ndarray) -> _NgramLevel:
    # Standard discount estimate from singleton and doubleton counts, clipped away from 0 and 1.
    n1, n2 = (np.count_nonzero(counts == frequency) + 1 for frequency in (1, 2))
    discount = np.clip(n1 / (n1 + 2 * n2), *DISCOUNT_RANGE)
    contexts, context_ids = np.unique(
        mix64(_ngram_context(ngrams)), return_inverse=True
    )
    totals = np.bincount(context_ids, counts)
    num_successors = np.bincount(context_ids)
    hashes = mix64(ngrams)
    sort_order = np.argsort(hashes)
    return _NgramLevel(
        SortedHashes(hashes[sort_order]),
        np.append(((counts - discount) / totals[context_ids])[sort_order], 0).astype(
            np.float32
        ),
        SortedHashes(contexts),
        np.append(discount * num_successors / totals, 1).astype(np.float32),
    )


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * length) - 1)


def _ngram_context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> np.uint64(SYMBOL_BITS)


@cache
def _build_symbol_table() -> np.ndarray:
    def encode_char(char: str) -> int:
        if unicodedata.category(char)[0] not in "LM":
            return _BLANK
        code_point = ord(char.lower()[0])
        return (
            code_point
            if code_point < 1 << SYMBOL_BITS
            else _SURROGATES[code_point % len(_SURROGATES)]
        )

    return np.array(
        [encode_char(chr(code_point)) for code_point in range(_LAST_LETTERS + 1)],
        np.uint16,
    )
