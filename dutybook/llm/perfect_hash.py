"""A compact, read-only table of counts, indexed by a minimal perfect hash.

The hash is built in levels (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets", 2017). A key that hashes to a position without a collision sets that bit, and
colliding keys are rehashed into the next, smaller level. A key's index is the rank of its bit: the
number of set bits before it. This costs about five bits per key, and the keys are not stored.
"""

import io
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

from dutybook.llm.batches import sizes_to_offsets
from dutybook.llm.words import mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class CountTable:
    """A map from 128-bit keys to counts. Each key is a row of two uint64 values.

    A missing key can also hash to a valid index, so the second half of each key is stored as a
    fingerprint. The false positive rate is 1 in 2**64.
    """

    level_sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build a table from distinct ``keys`` and their positive ``counts``."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must differ")
        levels, pending = [], keys
        while len(pending):
            size = -(-_BITS_PER_KEY * len(pending) // 64) * 64
            positions = _hash_positions(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        flags = np.concatenate([np.zeros(0, bool), *levels])
        table = cls(
            level_sizes=np.array(list(map(len, levels)), np.int64),
            bits=np.packbits(flags, bitorder="little").view("<u8"),
            fingerprints=np.zeros(len(keys), np.uint64),
            counts=np.zeros(len(keys), np.min_scalar_type(counts.max(initial=0))),
        )
        indexes = table.indexes(keys)
        table.fingerprints[indexes], table.counts[indexes] = keys[:, 1], counts
        return table

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        """Deserialize a table written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        """Serialize the table in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def indexes(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's unique zero-based index. Missing keys get an arbitrary index or -1."""
        indexes = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(sizes_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word, bit = np.divmod(
                start + _hash_positions(keys[pending], level, int(size)), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bits[word] & mask != 0
            rank = self._ranks[word] + np.bitwise_count(self.bits[word] & (mask - 1))
            indexes[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return indexes

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        indexes = self.indexes(keys)
        candidates = np.flatnonzero(indexes >= 0)
        matches = candidates[
            self.fingerprints[indexes[candidates]] == keys[candidates, 1]
        ]
        counts = np.zeros(len(keys), np.int64)
        counts[matches] = self.counts[indexes[matches]]
        return counts

    @cached_property
    def _ranks(self) -> np.ndarray:
        """The number of set bits before each 64-bit word."""
        return sizes_to_offsets(np.bitwise_count(self.bits))


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
