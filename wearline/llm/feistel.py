"""A keyed permutation of `range(size)` that tasks can evaluate at any index without a table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

_NUM_ROUNDS = 8


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class FeistelPermutation:
    """A Feistel network over integers of an even bit width, with a domain of at most 4 * `size`.

    Results outside `range(size)` are permuted again until they are in range (cycle-walking).
    """

    def __init__(self, size: int, key: int) -> None:
        self._size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        digest = hashlib.blake2b(
            str(key).encode(), digest_size=8 * _NUM_ROUNDS
        ).digest()
        self._subkeys = np.frombuffer(digest, "<u8")

    def forward(self, values: Sequence[int]) -> np.ndarray:
        return self._walk(values, self._subkeys)

    def inverse(self, values: Sequence[int]) -> np.ndarray:
        return self._walk(values, self._subkeys[::-1])

    def _walk(self, values: Sequence[int], subkeys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self._size - 1} are permuted."
            )
        mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ _splitmix64_finalize(right + subkey) & mask
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
