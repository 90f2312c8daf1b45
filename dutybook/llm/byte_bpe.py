"""Vectorized byte-level BPE that produces the same token IDs as the ``tokenizers`` library.

Merges never cross pre-token boundaries, so texts are split with array operations and the library
encodes only the distinct pre-tokens. Pre-tokenization follows the byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?other symbols|whitespace
"""

import json
import re
import sys
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dutybook.llm.batches import to_utf8_buffers
from dutybook.llm.vocabulary import CachedWordEncoder, split_texts

_UNSEEN, _LETTER, _DIGIT, _SIGN, _WHITE = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class ByteBpe:
    """Tokenizer built from a JSON ``definition``. Added tokens are matched literally in text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(("|".join(longest_first) or "(?!)").encode())
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._byte_kinds = self._kinds_of(np.arange(256)).tobytes()
        self._memo = CachedWordEncoder(self._merge)
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without adding BOS or EOS tokens."""
        return self._memo.encode(self.pre_tokens(texts))

    def encode_ended(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat token ID array with ``eos_id`` after each text, and the text offsets."""
        encoded = self.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    def count_pieces(self, pre_token: str) -> int:
        """Count the tokens produced by encoding a pre-token."""
        return 1 if pre_token in self._added else len(self._pieces(pre_token))

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens that concatenate back to the original text."""
        data, offsets = to_utf8_buffers(texts)
        raw = data.tobytes()
        added_spans = self._added_spans(raw, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, int)] = True

        char_classes = self._kinds_by_byte(raw, data)
        is_split = is_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run; a plain space joins the next pre-token.
        run_ends = (
            np.flatnonzero(
                (char_classes[:-1] == _WHITE) & is_split[1:-1] & ~is_boundary[1:-1]
            )
            + 1
        )
        last_char_starts = run_ends - 1
        while (is_continuation := data[last_char_starts] & 0xC0 == 0x80).any():
            last_char_starts -= is_continuation
        is_split[last_char_starts] = True
        is_split[run_ends] = data[last_char_starts] != ord(" ")

        for start, end in map(re.Match.span, _CONTRACTION.finditer(raw)):
            if is_split[start] and not (is_boundary[start + 1] or is_boundary[end - 1]):
                is_split[start + 1], is_split[end] = False, True
        for start, end in added_spans:
            is_split[start + 1 : end] = False
        return split_texts(data, offsets, is_split)

    def _added_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        finditer = self._added_pattern.finditer
        return [
            match.span()
            for text_span in pairwise(offsets.tolist())
            for match in finditer(raw, *text_span)
        ]

    def _kinds_by_byte(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(raw.translate(self._byte_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[non_ascii] = np.repeat(self._kinds_of(code_points), byte_widths)
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for new ones to match its Unicode version."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        samples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _WHITE)
        return self._kinds[code_points]

    def _pieces(self, pre_token: str) -> list:
        byte_level_text = (
            pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return self._tokenizer.model.tokenize(byte_level_text)

    def _merge(self, pre_token: str) -> list[int]:
        if pre_token in self._added:
            return [self._added[pre_token]]
        return [piece.id for piece in self._pieces(pre_token)]


def byte_bpe_loader(path: str) -> Callable[[], ByteBpe]:
    """Read a tokenizer file on the driver and return a function that loads it in any task."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return partial(_load, definition)


@lru_cache(maxsize=1)
def _load(definition: str) -> ByteBpe:
    return ByteBpe(definition)
