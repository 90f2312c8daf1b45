"""Remove boilerplate lines shared by many documents, such as menus, footers and notices."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dutybook.llm.batches import (
    Columns,
    map_batches,
    map_batches_with_passthrough,
    map_slices,
    sizes_to_offsets,
    find_runs,
    slice_batches,
    sanitize_text,
)
from dutybook.llm.perfect_hash import CountTable
from dutybook.operators.skew import look_up
from dutybook.sources.scratch import Scratch, stage

MIN_DOCS = 10
# Lines per index shard, at 10 to 13 bytes each.
SHARD_LINES = 1 << 19
# Maximum index size to broadcast. For a larger index, the probes are shuffled to its shards.
BROADCAST_BYTES = 64 << 20

_PROBES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class LineIndex:
    """Index of each line's document frequency, stored as one serialized ``table`` per ``shard``.

    Lines in fewer than ``min_docs`` documents are omitted, and lookups reject them by fingerprint.
    ``hits`` holds the sum of each shard's counts, and ``size`` the total table size in bytes.
    """

    shards: DataFrame
    min_docs: int
    hits: np.ndarray
    size: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_docs: int = 1, shard_lines: int = SHARD_LINES
    ) -> Self:
        """Count documents per distinct line, and index the lines found in ``min_docs`` or more."""
        line_keys = map_slices(
            docs.select(sanitize_text()), _distinct_keys, "key binary"
        )
        doc_counts = line_keys.groupBy("key").count().filter(F.col("count") >= min_docs)
        with Scratch(docs.sparkSession) as scratch:
            lines = scratch.stage(doc_counts)
            hits = np.zeros(max(1, math.ceil(lines.count() / shard_lines)), np.int64)
            shard = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast(
                "bigint"
            ) % len(hits)
            entries = F.collect_list(F.struct("key", "count")).alias("entries")
            shard_entries = lines.groupBy(shard.alias("shard")).agg(entries)
            shard_arrays = shard_entries.select("shard", "entries.key", "entries.count")
            schema = "shard bigint, hits bigint, table binary"
            shards = stage(map_slices(shard_arrays, _build_shards, schema, "count"))
        shard_stats = shards.select(
            "shard", "hits", F.octet_length("table").alias("size")
        ).toArrow()
        hits[shard_stats["shard"].to_numpy()] = shard_stats["hits"].to_numpy()
        return cls(shards, min_docs, hits, sum(shard_stats["size"].to_pylist()))


def compute_line_removals(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    index: LineIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's cleaned ``text``, ``n_lines``, ``n_dropped`` and other columns in ``rest``.

    Lines are compared after stripping ASCII whitespace and lowercasing A to Z. A line found in at
    least ``min_docs`` rows is dropped from all of them, however often it repeats within a row;
    blank lines are always kept. A null or empty text counts as one blank line. Ids are ignored, so
    duplicate rows count separately. Lines of any length are compared by 128-bit hash, column names
    cannot collide, and empty input returns no rows.

    Counts come from ``docs`` or from a prebuilt ``index``, such as one reused across thresholds or
    built on a larger corpus. ``broadcast_bytes`` only selects the lookup strategy.
    """
    index = index or LineIndex.build(docs, min_docs)
    if min_docs < max(index.min_docs, 1):
        raise ValueError(
            f"the index knows only lines in {index.min_docs} or more documents"
        )
    passthrough = docs.drop("text")
    df = docs.select(F.struct(passthrough["*"]).alias("rest"), sanitize_text())
    if index.size <= broadcast_bytes:
        serialized_shards = index.shards.select("shard", "table").collect()
        tables = {
            shard: CountTable.from_bytes(table) for shard, table in serialized_shards
        }
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
        is_common = partial(
            _probe_broadcast_index, broadcast_tables, len(index.hits), min_docs
        )
    else:
        df = _probe_partitioned_index(df, index, min_docs)
        is_common = _is_in_found_keys
    clean_batch = partial(_drop_lines, is_common)
    schema = "n_lines bigint, n_dropped bigint, text string"
    return map_batches_with_passthrough(
        df, lambda batches: map(clean_batch, slice_batches(batches)), schema
    )


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Clean ``text`` with ``compute_line_removals``, keeping all rows and columns of ``docs``."""
    temp_names = [
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    cleaned = compute_line_removals(docs.toDF(*temp_names), min_docs).select(
        "text", "rest.*"
    )
    return cleaned.select(*temp_names).toDF(*docs.columns)


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist()]


def _hash_line(line: bytes) -> bytes:
    return xxh3_128_digest(line.strip().lower())


def _line_key_sets(texts: pa.Array) -> list[set[bytes]]:
    blank_keys = {_hash_line(b"")}
    return [set(map(_hash_line, lines)) - blank_keys for lines in _split_lines(texts)]


def _split_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u8").astype(np.uint64).reshape(-1, 2)


def _get_shard_ids(key_halves: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard id, derived from its first four bytes."""
    return (key_halves[:, 0] >> 32).astype(np.int64) % shard_count


def _distinct_keys(docs: pa.RecordBatch) -> Columns:
    return {"key": [key for keys in _line_key_sets(docs["text"]) for key in keys]}


def _build_shards(shards: pa.RecordBatch) -> Columns:
    counts = [shard_counts.values.to_numpy() for shard_counts in shards["count"]]
    tables = map(
        CountTable.build, (_split_keys(keys.as_py()) for keys in shards["key"]), counts
    )
    return {
        "shard": shards["shard"],
        "hits": [shard_counts.sum() for shard_counts in counts],
        "table": [table.to_bytes() for table in tables],
    }


def _probe_broadcast_index(
    tables: Broadcast,
    shard_count: int,
    min_docs: int,
    _docs: pa.RecordBatch,
    keys: list[bytes],
) -> np.ndarray:
    key_halves = _split_keys(keys)
    shard_ids = _get_shard_ids(key_halves, shard_count)
    is_common = np.zeros(len(keys), bool)
    for shard, table in tables.value.items():
        is_common[shard_ids == shard] = (
            table.look_up(key_halves[shard_ids == shard]) >= min_docs
        )
    return is_common


def _probe_partitioned_index(
    df: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Add ``found``, the keys of each text's common lines, by shuffling probes to the shards.

    To limit skew, shards with very common lines are replicated and their probes salted by ``lane``.
    """
    salt_counts = 1 + index.hits // _PROBES_PER_TASK

    def build_probes(docs: pa.RecordBatch) -> Columns:
        key_sets = _line_key_sets(docs["text"])
        keys = [key for key_set in key_sets for key in key_set]
        text_hashes = np.repeat(docs["asker"].to_numpy(), list(map(len, key_sets)))
        shard_ids = _get_shard_ids(_split_keys(keys), len(salt_counts))
        return {
            "shard": shard_ids,
            "lane": text_hashes % salt_counts[shard_ids],
            "asker": text_hashes,
            "payload": keys,
        }

    # Rows with the same hash share results. Collisions are safe, as the results hold for any text.
    hashed_df = df.withColumn("asker", F.xxhash64("text"))
    schema = "shard bigint, lane bigint, asker bigint, payload binary"
    probes = map_slices(
        hashed_df.select("asker", "text"), build_probes, schema
    ).distinct()
    all_salts = F.explode(F.sequence(F.lit(0), F.expr(f"hits DIV {_PROBES_PER_TASK}")))
    tables = index.shards.select("shard", all_salts, F.lit(None), "table")
    partition_cols = ["shard", "lane"]
    partitioned = (
        probes.union(tables)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "asker")
    )
    matches = map_batches(
        partitioned,
        partial(_filter_common_probes, min_docs),
        "asker bigint, key binary",
    )
    common_keys = matches.groupBy("asker").agg(F.collect_list("key").alias("found"))
    return look_up(hashed_df, common_keys, "asker")


def _filter_common_probes(
    min_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Keep probes for common lines. A shard's table row (null ``asker``) precedes its probes."""
    shard = table = None
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["asker"].is_valid())
        for run in map(batch.slice, *find_runs(run_keys)):
            if not run["asker"][0].is_valid:
                shard = run["shard"][0]
                table = CountTable.from_bytes(run["payload"][0].as_py())
            elif run["shard"][0] == shard:
                hits = run.filter(
                    table.look_up(_split_keys(run["payload"].to_pylist())) >= min_docs
                )
                yield {"asker": hits["asker"], "key": hits["payload"]}


def _is_in_found_keys(docs: pa.RecordBatch, keys: list[bytes]) -> np.ndarray:
    common_keys = set(docs["found"].flatten().to_pylist())
    return np.array([key in common_keys for key in keys])


def _drop_lines(
    is_common: Callable[[pa.RecordBatch, list[bytes]], np.ndarray], docs: pa.RecordBatch
) -> Columns:
    doc_lines = _split_lines(docs["text"])
    offsets = sizes_to_offsets(list(map(len, doc_lines)))
    drop_mask = is_common(
        docs, [_hash_line(line) for lines in doc_lines for line in lines]
    )
    keep_mask = (~drop_mask).tolist()
    return {
        "rest": docs["rest"],
        "n_lines": np.diff(offsets),
        "n_dropped": np.diff(sizes_to_offsets(drop_mask)[offsets]),
        "text": [
            b"\n".join(compress(lines, keep_mask[start:end]))
            for lines, (start, end) in zip(doc_lines, pairwise(offsets))
        ],
    }
