"""Vectorised 64-bit hash functions that are deterministic across machines and runs."""

from __future__ import annotations

import numpy as np
import xxhash

from tallydock.llm.arrays import sizes_to_bounds

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_VECTORISED_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer. It is bijective, so distinct values never collide."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to ``0 .. num_buckets - 1`` by their high bits, preserving order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``content[start:end]`` span, reading eight bytes at a time."""
    words = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
    lengths = ends - starts
    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN_GAMMA
        ^ words[starts] & _low_byte_masks(lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ words[starts[pending] + offset] & _low_byte_masks(remaining)
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(content[start:end]) for start, end in spans
    ]
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


class SortedHashes:
    """A sorted array of distinct hashes, indexed by their high bits for fast lookups."""

    def __init__(self, hashes: np.ndarray, min_slots: int = 1) -> None:
        self.size = len(hashes)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        num_slots = max(min_slots, 2 * self.size)
        slot_sizes = np.bincount(hash_to_bucket(hashes, num_slots), minlength=num_slots)
        self._directory = sizes_to_bounds(slot_sizes)[:-1].astype(np.int32)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or ``size`` if it is not found."""
        indices = self._directory[hash_to_bucket(queries, len(self._directory))].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[indices] < queries)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < queries[pending]]
        return np.where(self._hashes[indices] == queries, indices, self.size)


def _low_byte_masks(lengths: np.ndarray) -> np.ndarray:
    return _LOW_BYTE_MASKS.take(lengths, mode="clip")
