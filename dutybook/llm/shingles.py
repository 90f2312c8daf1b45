"""Word shingling and prefix filtering for set similarity joins."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dutybook.llm.batches import find_runs
from dutybook.llm.words import TokenizedTexts


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: texts must share at least ``percent`` of their ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order.

        ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
        and a text with no words yields none.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        offsets = words.offsets
        starts, ngram_hashes = words.ngrams(word_hashes, self.width)
        hashes_by_text = np.split(ngram_hashes, np.searchsorted(starts, offsets[1:-1]))
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.width)
        ):
            text_hash = xxh3_64_intdigest(
                word_hashes[offsets[text_idx] : offsets[text_idx + 1]].tobytes()
            )
            hashes_by_text[text_idx] = np.array([text_hash], np.uint64)
        sorted_hashes = (np.sort(hashes.view(np.int64)) for hashes in hashes_by_text)
        return [hashes[find_runs(hashes)[0]] for hashes in sorted_hashes]

    def prefix(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the indices of the rarest ``shingles``, a few more than a similar set could lack.

        The prefixes of two similar sets then share at least ``quorum`` shingles. This holds even
        for approximate ``frequencies``, as long as all sets use the same ones.
        """
        prefix_length = self._dispensable(len(shingles)) + _chance_overlap_bound(
            len(shingles)
        )
        return np.argsort(frequencies, kind="stable")[:prefix_length]

    def quorum(self, size: int) -> int:
        """Return the minimum prefix overlap between a set of this size and any similar set."""
        return _chance_overlap_bound(size - self._dispensable(size))

    def _dispensable(self, size: int) -> int:
        return size * (100 - self.percent) // 100


def _chance_overlap_bound(size: int) -> int:
    """Return a shingle count above the typical chance overlap of unrelated texts of this size."""
    return 1 + size // 50
