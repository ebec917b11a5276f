"""Vectorised n-gram hashing over batches of sequences, and n-gram lookup tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd

from postpulse.llm.arrays import sizes_to_offsets

_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def extend(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash key of each sequence after appending one symbol."""
    mixed = (keys ^ symbols) * _HASH_MULTIPLIER + 1
    return mixed ^ (mixed >> 29 & (2**35 - 1))


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash all but the last symbol of each row, matching the keys from `iter_context_keys`."""
    return reduce(extend, ngrams.T[-2::-1], np.full(len(ngrams), _HASH_MULTIPLIER))


def lag_symbols(
    symbols: np.ndarray, sizes: np.ndarray, lag: int, padding: int
) -> np.ndarray:
    """Return the symbol `lag` positions earlier in the same sequence, or `padding` if none."""
    positions = np.arange(len(symbols)) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    return np.where(positions >= lag, np.roll(symbols, lag), padding)


def iter_context_keys(
    symbols: np.ndarray, sizes: np.ndarray, max_length: int, padding: int
) -> Iterator[np.ndarray]:
    """Yield the hash keys of each symbol's preceding context, for lengths 0 to `max_length`."""
    keys = np.full(len(symbols), _HASH_MULTIPLIER)
    yield keys
    for lag in range(1, max_length + 1):
        keys = extend(keys, lag_symbols(symbols, sizes, lag, padding))
        yield keys


class Table:
    """Lookup table from n-gram keys to numeric rows, with a default row for unknown keys."""

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, default: Sequence[float]
    ) -> None:
        keys, first_indices = np.unique(keys, return_index=True)
        self._keys = pd.Index(keys)
        self._values = np.vstack([values[first_indices], default])

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, values and default row needed to reconstruct this table."""
        return self._keys.to_numpy(), self._values[:-1], self._values[-1]

    def __len__(self) -> int:
        return len(self._keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._keys.get_indexer(keys), axis=0)
