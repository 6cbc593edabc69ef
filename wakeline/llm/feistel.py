"""A keyed permutation of ``range(size)`` that any task can evaluate for any index, without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from wakeline.llm.arrays import mix64


class FeistelPermutation:
    """An eight-round Feistel network on the smallest even number of bits that can represent ``size`` values.

    Out-of-range outputs are re-encrypted until they are in range (cycle-walking), which takes fewer than four steps
    on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << self._half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise IndexError(f"the permutation covers only {self.size} values")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def slots(self, indexes: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(
            indexes, lambda values: self._network(values, self._round_keys)
        )

    def indexes(self, slots: np.ndarray) -> np.ndarray:
        """Return the original index of each permuted position (the inverse of :meth:`slots`)."""
        return self._walk(
            slots, lambda values: self._network(values, self._round_keys[::-1])
        )
