"""Pack documents into training sequences using bounded-space best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_slices,
    sizes_to_offsets,
)
from dutybook.llm.byte_bpe import ByteBpe, byte_bpe_loader
from dutybook.operators.skew import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
OPEN_BINS = 256
# Target number of rounds per packer. Each round has roughly one document per open bin.
ROUNDS_PER_PACKER = 16

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class BestFitPacker:
    """Online best-fit packer that closes the fullest bin when it would exceed ``open_bins``.

    Free space is tracked in a bitmask: bit ``n`` is set if an open bin has exactly ``n`` free
    slots. An item's best fit is the lowest set bit at or above its length, and the fullest bin is
    the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_bits = 0
        self._bins_by_free = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens can't go into {self._capacity}"
            )
        if candidate_bits := self._free_bits >> length << length:
            bin_id, free = self._take_lowest(candidate_bits)
        else:
            bin_id, free = self._opened, self._capacity
            self._opened += 1
        if free > length:
            self._keep_open(bin_id, free - length)
        return bin_id, self._capacity - free

    def _take_lowest(self, bits: int) -> tuple[int, int]:
        free = (bits & -bits).bit_length() - 1
        bin_id = self._bins_by_free[free].pop()
        if not self._bins_by_free[free]:
            self._free_bits ^= 1 << free
        self._vacancies += 1
        return bin_id, free

    def _keep_open(self, bin_id: int, free: int) -> None:
        if not self._vacancies:
            self._take_lowest(self._free_bits)
        self._vacancies -= 1
        self._bins_by_free[free].append(bin_id)
        self._free_bits |= 1 << free


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity``.

    Only documents over the capacity are split, and the remainder goes in the first piece. A null or
    empty text yields one piece containing only the end id. Returns ``doc_id``, the zero-based
    ``piece`` index, its ``start`` in the document, its ``length``, and its ``ids`` as little-endian
    uint32. Long texts are not truncated, other columns are ignored, and empty input yields no rows.
    """
    split_batch = partial(
        _tokenize_and_split, byte_bpe_loader(tokenizer_path), end_id, capacity
    )
    return map_slices(select_id_and_text(docs), split_batch, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    doc_count: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    The pieces of roughly ``doc_count`` documents are hash-partitioned across independent packers.
    Each packer works in rounds, longest piece first within a round, so that short pieces fill the
    gaps left by long ones. The result is deterministic across partitionings and retries: ties are
    broken by id and then by content hash, and duplicate rows are each placed. Other columns pass
    through, so drop ``ids`` first if only the layout is needed. Existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    packers = max(1, math.ceil(doc_count / (open_bins * ROUNDS_PER_PACKER)))
    rounds = max(1, math.ceil(doc_count / (open_bins * packers)))
    hashable_cols = (
        pieces[i] for i, (_, dtype) in enumerate(pieces.dtypes) if "map<" not in dtype
    )
    content_hash = F.xxhash64(*hashable_cols)
    bucket = F.pmod(content_hash, F.lit(packers * rounds))
    assigned = pieces.select(
        (bucket % packers).alias("packer"),
        F.struct(bucket, -F.col("length"), "doc_id", "piece", content_hash).alias(
            "order"
        ),
        F.struct("*").alias("row"),
    )
    partitioned = assigned.repartitionById(
        min(packers, get_shuffle_partitions(pieces)), F.col("packer").cast("int")
    )
    sorted_pieces = partitioned.sortWithinPartitions("packer", "order").drop("order")
    schema = f"row struct<{pieces.schema.toDDL()}>, sequence_id bigint, offset bigint"
    packed = map_batches(
        sorted_pieces, partial(_pack_partition, capacity, open_bins, packers), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    load: Callable[[], ByteBpe], end_id: int, capacity: int, docs: pa.RecordBatch
) -> Columns:
    ids, doc_offsets = load().encode_ended(docs["text"], end_id)
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    offsets = np.append(
        0, doc_offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(offsets),
        "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
    }


def _pack_partition(
    capacity: int, open_bins: int, packers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_packer_id = packer = None
    for batch in batches:
        sequence_ids, offsets = [], []
        lengths = batch["row"].field("length")
        for packer_id, length in zip(batch["packer"].to_pylist(), lengths.to_pylist()):
            if packer_id != current_packer_id:
                current_packer_id = packer_id
                packer = BestFitPacker(capacity, open_bins)
            bin_id, offset = packer.place(length)
            sequence_ids.append(bin_id * packers + packer_id)
            offsets.append(offset)
        yield {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
