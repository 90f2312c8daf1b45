"""SentencePiece BPE tokenizer that encodes left to right with backtracking.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder therefore picks the longest piece compatible with the previous one, and backtracks if there
is none. Each prefix has only one valid encoding, so a position that fails once will always fail.
Tracking failed positions in a bitset keeps the running time linear in the word length.
"""

import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from dutybook.llm.batches import lengths, sizes_to_offsets, to_utf8_buffers
from dutybook.llm.vocabulary import CachedWordEncoder, split_texts

SPACE_MARKER = "▁"
PAIR_CACHE_SIZE = 1 << 18

# Contains input that common normalizers change: leading, trailing and double spaces, a ligature
# and a tab.
_NORMALIZATION_TEST_TEXT = " Unnormalised  ﬁligree\tinterrelationships thereof, 12345 "
# Maps Python's surrogate escapes for invalid UTF-8 bytes to the replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceModel:
    """Tokenizer for a serialized ``.model`` file; ``sentencepiece`` only loads and validates it.

    The model must merge by score, use byte fallback, add a leading space and skip normalization.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._read_vocabulary(processor)

        self._matcher = ahocorasick.Automaton()
        for piece in self._ids:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._shorter = {piece: self._longest_prefix(piece) for piece in self._ids}
        self._fits = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        self._memo = CachedWordEncoder(self._encode_word)

        alphabet = "".join(piece for piece in self._ids if len(piece) == 1)
        self._foreign = re.compile(f"([^{re.escape(alphabet)}]+)")
        self._stands_alone = np.array(
            [byte < 0x80 and chr(byte) not in self._ids for byte in range(256)]
        )
        if (
            len(self._byte_ids) != 256
            or any(
                " " in piece.lstrip(" ") or self._foreign.search(piece)
                for piece in self._ids
            )
            or self.encode(pa.array([_NORMALIZATION_TEST_TEXT]))[0].as_py()
            != processor.encode(_NORMALIZATION_TEST_TEXT)
        ):
            raise ValueError(
                "not a word-wise BPE model with byte fallback and no normalisation"
            )

    def _read_vocabulary(self, processor: SentencePieceProcessor) -> None:
        self._ids, self._scores, self._byte_ids, surfaces = {}, {}, {}, []
        self._has_leading_space = np.zeros(len(processor), bool)
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                byte = int(piece.strip("<>"), 16)
                self._byte_ids[byte] = token_id
                surfaces.append(bytes([byte]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self._ids[piece], self._scores[piece] = token_id, processor.get_score(
                    token_id
                )
                self._has_leading_space[token_id] = piece.startswith(" ")
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in surfaces])

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ids), "")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without adding BOS or EOS tokens."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = to_utf8_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        # Pieces never span a word and its trailing spaces, or an out-of-vocabulary character.
        is_space = data == ord(" ")
        is_oov = self._stands_alone[data]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (is_space[1:] & ~is_space[:-1]) | is_oov[1:] | is_oov[:-1]
        is_split[offsets] = True
        return self._memo.encode(split_texts(data, offsets, is_split))

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for index, segment in enumerate(self._foreign.split(word)):
            if index % 2:
                ids += map(self._byte_ids.get, segment.encode())
            else:
                ids += map(self._ids.get, self._backtrack(segment))
        return ids

    def _backtrack(self, word: str) -> list[str]:
        """Split a word into pieces. All of its characters must be in the vocabulary."""
        size = len(word)
        longest_prefix = self._shorter
        is_compatible = self._fits
        longest_match = [""] * (size + 1)
        for last_index, (last_offset, piece) in self._matcher.iter(word):
            longest_match[last_index - last_offset] = piece

        failed = bytearray(size // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while position < size:
            end = position + len(piece)
            if not piece:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = longest_prefix[pieces.pop()]
            elif failed[end >> 3] >> (end & 7) & 1 or not is_compatible(
                pieces[-1], piece
            ):
                piece = longest_prefix[piece]
            else:
                pieces.append(piece)
                position, piece = end, longest_match[end]
        return pieces[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE re-encoding preserves the pair. ``left`` is empty at word start."""
        parts = list(left + right)
        while candidates := [
            (-self._scores[merged], index)
            for index, merged in enumerate(map("".join, pairwise(parts)))
            if merged in self._scores
        ]:
            _, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode ID sequences, skipping control tokens and replacing invalid bytes with U+FFFD."""
        ids = sequences.flatten().to_numpy()
        data, byte_offsets = to_utf8_buffers(self._surfaces.take(ids))
        is_control = self._is_control[ids]
        texts = []
        for start, end in pairwise(sizes_to_offsets(lengths(sequences)).tolist()):
            while start < end and is_control[start]:
                start += 1
            # A multibyte character cannot span a control token.
            splits = byte_offsets[
                [start, *(start + np.flatnonzero(is_control[start:end])), end]
            ]
            splits[0] += start < end and self._has_leading_space[ids[start]]
            texts.append(
                "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits))
            )
        return texts


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
