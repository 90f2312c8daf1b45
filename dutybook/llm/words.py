"""Vectorized word tokenization and n-gram hashing.

Words are delimited by ASCII whitespace: the space and the controls from tab to carriage return.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dutybook.llm.batches import lengths, sizes_to_offsets

# The multipliers and the increment of the SplitMix64 generator.
_FIRST, _SECOND, _INCREMENT = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a uint64 bijection in which each input bit affects every output bit."""
    values = values + _INCREMENT
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, width):
        window_hashes = mix64(window_hashes) ^ hashes[offset : offset + num_windows]
    return window_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. ``counts`` holds the
    word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split ``texts`` into words. The input must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        text_indices = np.repeat(np.arange(len(texts)), lengths(parts))[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, codes[is_word], text_indices, counts)

    @property
    def offsets(self) -> np.ndarray:
        """The word offsets that delimit each text."""
        return sizes_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def ngrams(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram that does not cross a text boundary."""
        window_hashes = hash_windows(word_hashes, width)
        starts = np.flatnonzero(
            self.owners[: len(window_hashes)] == self.owners[width - 1 :]
        )
        return starts, window_hashes[starts]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per word, for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])
