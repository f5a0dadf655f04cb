"""Helpers for flat NumPy arrays that store variable-length groups contiguously."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_group_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the group containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row in each run of equal ``keys``."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of rows with equal ``keys``."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of each group. Empty groups sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(
        values, bounds[non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def build_struct_lists(
    group_indices: np.ndarray, num_groups: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per group. Rows must be sorted by ``group_indices``."""
    offsets = np.searchsorted(group_indices, np.arange(num_groups + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and bounds of string or binary values. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
    ), bounds - bounds[0]
