"""Encode and decode a corpus with a SentencePiece BPE model, matching the library exactly."""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.llm.backtracking import PieceModel
from dutybook.llm.batches import Columns, to_list_array, select_id_and_text, map_slices

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def encode(
    docs: DataFrame, model_path: str, begin: bool = False, end: bool = True
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the text for every row, regardless of its id.

    Tied merges are applied leftmost first, and duplicate rows are preserved.
    ``begin`` and ``end`` add the BOS and EOS tokens; a null or empty text gets no other tokens.
    Long texts are not truncated, other columns are ignored, and empty input yields no rows.
    """
    encode_batch = partial(_encode, _read_model(model_path), begin, end)
    return map_slices(select_id_and_text(docs), encode_batch, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null lists and ids add no text."""
    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    ids_df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    decode_batch = partial(_decode, _read_model(model_path))
    return map_slices(ids_df, decode_batch, "doc_id bigint, text string", "ids")


def round_trip(
    docs: DataFrame, model_path: str, begin: bool = False, end: bool = True
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the decoded ``text``.

    The text matches the input, except that U+2581, the model's whitespace marker, becomes a space.
    """
    round_trip_batch = partial(_round_trip, _read_model(model_path), begin, end)
    return map_slices(
        select_id_and_text(docs), round_trip_batch, f"{_ENCODED_SCHEMA}, text string"
    )


def _read_model(model_path: str) -> bytes:
    """Read the model bytes to ship with the tasks, failing fast if the model is unsupported."""
    serialized = Path(model_path).read_bytes()
    _load(serialized)
    return serialized


@lru_cache(maxsize=1)
def _load(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _encode(serialized: bytes, begin: bool, end: bool, docs: pa.RecordBatch) -> Columns:
    model = _load(serialized)
    encoded = model.encode(docs["text"])
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    offset_shifts = np.arange(len(offsets))
    if begin:
        ids = np.insert(ids, offsets[:-1], model.begin_id)
        offsets = offsets + offset_shifts
    if end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + offset_shifts
    return {"doc_id": docs["doc_id"], "ids": to_list_array(offsets, ids)}


def _decode(serialized: bytes, encoded: pa.RecordBatch | Columns) -> Columns:
    return {
        "doc_id": encoded["doc_id"],
        "text": _load(serialized).decode(encoded["ids"]),
    }


def _round_trip(
    serialized: bytes, begin: bool, end: bool, docs: pa.RecordBatch
) -> Columns:
    encoded = _encode(serialized, begin, end, docs)
    return encoded | _decode(serialized, encoded)
