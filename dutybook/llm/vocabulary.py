"""Shared tokenizer utilities: path resolution, text splitting and cached word encoding."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from dutybook.llm.batches import to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Per-process memory budget for the cache of encoded words.
MEMO_BYTES = 16 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / name)


def split_texts(
    data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    """Split each text in the UTF-8 ``data``, delimited by ``text_offsets``, at the marked offsets.

    ``is_boundary`` must have one more entry than ``data`` and be true at all ``text_offsets``.
    """
    boundaries = np.flatnonzero(is_boundary)
    offsets = pa.py_buffer(boundaries.astype(np.int32))
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1, offsets, pa.py_buffer(data)
    )
    return to_list_array(np.searchsorted(boundaries, text_offsets), parts)


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode`` only on a cache miss.

    A full cache evicts the newer half of its entries, since common words tend to appear early.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, texts.flatten()]).dictionary_encode()
        uncached_words = encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [self._ids, pa.array(map(self._encode, uncached_words), _TOKEN_IDS_TYPE)]
        )
        is_full = encoded.dictionary.nbytes + ids.nbytes > MEMO_BYTES
        num_retained = len(ids) // 2 if is_full else len(ids)
        self._words, self._ids = encoded.dictionary[:num_retained], ids[:num_retained]

        ids_per_word = ids.take(encoded.indices[num_cached:])
        return to_list_array(
            ids_per_word.offsets.to_numpy()[texts.offsets.to_numpy()],
            ids_per_word.values,
        )
