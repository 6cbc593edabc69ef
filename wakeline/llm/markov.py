"""Smoothed, byte-level, variable-order Markov models for short strings.

An n-gram is a byte and up to ``ORDER`` preceding bytes, packed into one integer below a marker bit. Dropping an
n-gram's last byte therefore gives its context.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import to_ragged_bytes, concat_ranges, runs

ORDER = 6

# Start- and end-of-string sentinels. These bytes never occur in valid UTF-8.
_START, _END = 0xFE, 0xFF


def ngrams_by_order(strings: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each byte and end sentinel, lowest order first, and the string offsets."""
    data, offsets = to_ragged_bytes(strings)
    data, offsets = np.insert(data, offsets[1:], _END).astype(
        np.int64
    ), offsets + np.arange(len(offsets))
    position = concat_ranges(0, np.diff(offsets))

    def generate_ngrams() -> Iterator[np.ndarray]:
        packed = np.zeros(len(data), np.int64)
        for lag in range(ORDER + 1):
            packed |= np.where(position >= lag, np.roll(data, lag), _START) << 8 * lag
            yield packed | 1 << 8 * (lag + 1)

    return generate_ngrams(), offsets


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


class MarkovModel:
    """An n-gram model with Witten-Bell interpolation. Each byte is predicted from its longest known context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        order = order[counts[order] > 0]
        self._grams, counts = grams[order], counts[order]
        starts, num_distinct = runs(self._grams >> 8)
        denominators = np.add.reduceat(counts, starts) + num_distinct
        self._contexts = self._grams[starts] >> 8
        self._escapes = num_distinct / denominators
        self._shares = counts / np.repeat(denominators, num_distinct)

    def log_likelihood(self, strings: pa.Array) -> np.ndarray:
        """Return each string's mean log probability per byte, including the end sentinel."""
        by_order, offsets = ngrams_by_order(strings)
        probability = np.full(offsets[-1], 1 / 256)
        for ngrams in by_order:
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            probability *= _look_up(self._contexts, self._escapes, distinct >> 8, 1.0)[
                inverse
            ]
            probability += _look_up(self._grams, self._shares, distinct, 0.0)[inverse]
        return np.add.reduceat(np.log(probability), offsets[:-1]) / np.diff(offsets)
