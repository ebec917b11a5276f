"""Helpers for the Arrow and NumPy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes add up to at most `limit`, or that hold one row."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, int(end))
        start = int(end)


def text_ranges(texts: pa.Array) -> Iterator[slice]:
    """Ranges of whole texts that are small enough for their per-token arrays to stay small."""
    return bounded_ranges(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for a null one."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def as_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The values, cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sum_lists(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of some consecutive lists, as floats."""
    return np.bincount(list_parent_indices(sizes), values, len(sizes)).astype(
        np.float64
    )
