"""Keyed pseudorandom permutation of an integer range, computed independently for each index."""

from hashlib import shake_128

import numpy as np

from dutybook.llm.words import mix64

ROUNDS = 8


class Permutation:
    """Permutation of the integers from 0 to ``size`` - 1 that needs no lookup table.

    A Feistel network permutes the range rounded up to a power of four. Cycle walking reapplies it
    until the result is below ``size``, which takes fewer than four passes on average (Black and
    Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). It mixes well, but is not
    cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._round_keys)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << self._half_bits | left
