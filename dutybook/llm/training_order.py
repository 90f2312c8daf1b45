"""Write a corpus as binary token shards, pre-shuffled into training order."""

import json
import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.llm.batches import Columns, select_id_and_text, map_batches, slice_batches
from dutybook.llm.byte_bpe import ByteBpe, byte_bpe_loader
from dutybook.llm.feistel import Permutation
from dutybook.operators.skew import get_shuffle_partitions
from dutybook.sources import files
from dutybook.sources.sinks import OutputFolder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096

_INPUT_CHANGED_MESSAGE = (
    "the documents changed between the two readings; store them first"
)
_INDEX_SCHEMA = (
    "sequence_id bigint, slot bigint, shard bigint, byte_offset bigint, n_tokens int, "
    "doc_ids array<bigint>, ids_crc32 bigint"
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to locate a slot. Shards have no header and a fixed stride."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.sequences / self.shard_sequences)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in ``shard``."""
        return range(self.sequences)[shard * self.shard_sequences :][
            : self.shard_sequences
        ]


def write_training_order(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    key: str,
    out_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write ``docs`` as token shards in an order seeded by ``key``, and return the shard index.

    Within each partition, rows are tokenized regardless of id, terminated with ``end_id`` and
    packed into sequences; the last sequence is padded with ``end_id``. A null or empty text yields
    only ``end_id``, and an empty table yields no shards. The index holds each sequence's corpus
    ``sequence_id``, training position (``slot``), ``shard``, ``byte_offset``, ``n_tokens`` before
    padding, ``doc_ids`` and byte checksum (``ids_crc32``). Long texts span multiple sequences,
    duplicate rows are all written, and other columns are ignored.

    ``docs`` is scanned twice, first to count, so tokens are materialized only in a single shuffle.
    It should be a stored table: the job fails if its partitions change between the two passes.
    Rerunning with the same ``out_dir`` keeps the shards that are already complete.
    """
    load = byte_bpe_loader(tokenizer_path)
    dtype = "<u2" if max(load().size - 1, end_id) < 1 << 16 else "<u4"
    docs_with_partition = select_id_and_text(docs).withColumn(
        "part", F.spark_partition_id()
    )
    pack_sequences = partial(_build_sequences, load, end_id, sequence_tokens, dtype)
    sequences = map_batches(
        docs_with_partition, pack_sequences, "part int, place bigint, ids_crc32 bigint"
    )

    # Collects only one row per partition.
    checksum = F.bit_xor(F.xxhash64("part", "place", "ids_crc32"))
    partition_stats = sorted(
        sequences.groupBy("part").agg(F.count("*"), checksum).collect()
    )
    id_ranges, num_sequences = {}, 0
    for partition_id, size, _ in partition_stats:
        id_ranges[partition_id], num_sequences = (
            range(num_sequences, num_sequences + size),
            num_sequences + size,
        )
    layout = ShardLayout(num_sequences, sequence_tokens, shard_sequences, dtype)
    settings = {
        "key": key,
        "layout": asdict(layout),
        "checksum": sum(row[2] for row in partition_stats),
    }
    output = OutputFolder(docs.sparkSession, out_dir, "training_order", **settings)

    assign_slots = partial(
        _assign_slots, id_ranges, Permutation(num_sequences, key), layout
    )
    with_slots = map_batches(
        docs_with_partition,
        lambda batches: map(assign_slots, pack_sequences(batches)),
        f"{_INDEX_SCHEMA}, ids binary",
    )
    num_partitions = max(1, min(layout.shards, get_shuffle_partitions(docs)))
    target_partition = F.expr(
        f"CAST(shard * {num_partitions} DIV {max(layout.shards, 1)} AS int)"
    )
    sorted_sequences = with_slots.repartitionById(
        num_partitions, target_partition
    ).sortWithinPartitions("slot")
    write_shards = partial(
        _write_shards, files.qualify_path(docs.sparkSession, output.path), layout
    )
    index = output.write(
        "index", map_batches(sorted_sequences, write_shards, _INDEX_SCHEMA)
    )
    if index.count() != num_sequences:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    return index


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids from ``first_slot`` on, so training can resume at any step.

    ``folder`` is an absolute path or a URI. No Spark session is required.
    """
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/_run.json") as metadata_file:
        layout = ShardLayout(**json.loads(metadata_file.read())["layout"])
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        slots = layout.slots_of(shard)
        with fs.open_input_file(_shard_path(root, shard)) as file:
            for slot in range(max(first_slot, slots.start), slots.stop):
                sequence_bytes = file.read_at(
                    layout.stride, (slot - slots.start) * layout.stride
                )
                yield np.frombuffer(sequence_bytes, layout.dtype)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe=":/@")
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08}.bin"


def _build_sequences(
    load: Callable[[], ByteBpe],
    end_id: int,
    width: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize one partition and pack it into sequences, indexed within it by ``place``."""
    token_ids, doc_ends, doc_ids, next_position = (
        np.empty(0, dtype),
        np.empty(0, np.int64),
        [],
        0,
    )

    def build_batch(count: int) -> Columns:
        starts = np.arange(count) * width
        first_docs = np.searchsorted(doc_ends, starts, "right")
        last_docs = np.searchsorted(doc_ends, starts + width)
        padded = np.pad(
            token_ids,
            (0, max(0, count * width - len(token_ids))),
            constant_values=end_id,
        )
        sequence_bytes = [padded[start : start + width].tobytes() for start in starts]
        return {
            "part": [partition_id] * count,
            "place": next_position + np.arange(count),
            "n_tokens": np.minimum(len(token_ids) - starts, width),
            "doc_ids": [
                doc_ids[first : last + 1] for first, last in zip(first_docs, last_docs)
            ],
            "ids": sequence_bytes,
            "ids_crc32": list(map(zlib.crc32, sequence_bytes)),
        }

    for docs in slice_batches(batches):
        partition_id = docs["part"][0].as_py()
        new_ids, offsets = load().encode_ended(docs["text"], end_id)
        doc_ends = np.append(doc_ends, len(token_ids) + offsets[1:])
        token_ids, doc_ids = (
            np.append(token_ids, new_ids.astype(dtype)),
            doc_ids + docs["doc_id"].to_pylist(),
        )
        if num_full := len(token_ids) // width:
            yield build_batch(num_full)
            tokens_consumed = num_full * width
            docs_consumed = np.searchsorted(doc_ends, tokens_consumed, "right")
            token_ids, doc_ends, doc_ids = (
                token_ids[tokens_consumed:],
                doc_ends[docs_consumed:] - tokens_consumed,
                doc_ids[docs_consumed:],
            )
            next_position += num_full
    if len(token_ids):
        yield build_batch(1)


def _assign_slots(
    numbers: dict[int, range],
    order: Permutation,
    layout: ShardLayout,
    sequences: Columns,
) -> Columns:
    id_range = numbers.get(sequences["part"][0], range(0))
    if sequences["place"][-1] >= len(id_range):
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    sequence_ids = id_range.start + sequences["place"]
    slots = order.forward(sequence_ids)
    shards, shard_positions = np.divmod(slots, layout.shard_sequences)
    return sequences | {
        "sequence_id": sequence_ids,
        "slot": slots,
        "shard": shards,
        "byte_offset": shard_positions * layout.stride,
    }


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write each shard to a unique temporary file and rename it, so retries are idempotent."""
    fs, root = _resolve_filesystem(folder)
    rows = (row for batch in slice_batches(batches, "ids") for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        path, entries = _shard_path(root, shard), list(shard_rows)
        if [entry["slot"] for entry in entries] != list(layout.slots_of(shard)):
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        if fs.get_file_info(path).type == FileType.NotFound:
            temp_path = f"{root}/_unfinished-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
                for entry in entries:
                    file.write(entry["ids"])
            fs.move(temp_path, path)
        yield {name: [entry[name] for entry in entries] for name in entries[0]}
