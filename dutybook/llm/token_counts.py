"""Exact token counts without materializing token ids: BPE runs once per distinct pre-token."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.llm.batches import (
    Columns,
    to_list_array,
    select_id_and_text,
    lengths,
    map_slices,
    find_runs,
)
from dutybook.llm.byte_bpe import ByteBpe, byte_bpe_loader
from dutybook.llm.frequent import collect_most_frequent
from dutybook.operators.skew import join_skewed
from dutybook.sources.scratch import Scratch, stage

# Limits on the broadcast vocabulary: maximum number of pre-tokens and maximum bytes per pre-token.
COMMON_PRE_TOKENS = 400_000
COMMON_PRE_TOKEN_BYTES = 40

_Loader = Callable[[], ByteBpe]
_FREQUENCIES_SCHEMA = (
    "doc_id bigint, n_bytes bigint, common_tokens bigint, "
    "rare array<struct<pre_token: string, frequency: bigint>>"
)


def pre_token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``frequency`` and number of BPE ``pieces``."""
    load = byte_bpe_loader(tokenizer_path)
    schema = "pre_token string, frequency bigint"
    partial_counts = map_slices(
        select_id_and_text(docs).select("text"),
        partial(_count_pre_tokens, load),
        schema,
    )
    distinct = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_slices(
        distinct, partial(_add_pieces, load), f"{schema}, pieces int", "pre_token"
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and byte-level BPE ``n_tokens`` per row of ``docs``.

    A document's count is the sum of frequency times pieces over its pre-tokens. The join is split
    to avoid skew: up to ``common_pre_tokens`` of the most frequent are broadcast and joined
    map-side, which covers every hot key, and the long tail is shuffled.

    Null and empty texts count as 0. Rows with a null or duplicate id are counted separately.
    Long texts are not truncated, other columns are ignored, and an empty table returns no rows.
    """
    load = byte_bpe_loader(tokenizer_path)
    with Scratch(docs.sparkSession) as scratch:
        piece_counts = scratch.stage(pre_token_pieces(docs, tokenizer_path))
        short_pre_tokens = piece_counts.filter(
            F.octet_length("pre_token") <= COMMON_PRE_TOKEN_BYTES
        )
        common = docs.sparkSession.sparkContext.broadcast(
            collect_most_frequent(
                short_pre_tokens, "frequency", common_pre_tokens
            ).select(["pre_token", "pieces"])
        )
        doc_frequencies = map_slices(
            select_id_and_text(docs),
            partial(_compute_doc_frequencies, load, common),
            _FREQUENCIES_SCHEMA,
        )
        keyed_docs = scratch.stage(
            doc_frequencies.withColumn("row", F.monotonically_increasing_id())
        )

        rare_pre_tokens = keyed_docs.select("row", F.inline("rare"))
        rare_with_pieces = join_skewed(
            rare_pre_tokens, piece_counts.drop("frequency"), "pre_token"
        )
        rare_counts = rare_with_pieces.groupBy("row").agg(
            F.expr("sum(frequency * pieces) AS rare_tokens")
        )
        total_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
        doc_counts = keyed_docs.join(rare_counts, "row", "left")
        return stage(
            doc_counts.select("doc_id", "n_bytes", total_tokens.alias("n_tokens"))
        )


def _count_pre_tokens(load: _Loader, docs: pa.RecordBatch) -> Columns:
    value_counts = load().pre_tokens(docs["text"]).values.value_counts()
    return {
        "pre_token": value_counts.field("values"),
        "frequency": value_counts.field("counts"),
    }


def _add_pieces(load: _Loader, distinct: pa.RecordBatch) -> Columns:
    piece_counts = list(
        map(load().count_pieces, distinct["pre_token"].to_numpy(zero_copy_only=False))
    )
    return {
        "pre_token": distinct["pre_token"],
        "frequency": distinct["frequency"],
        "pieces": piece_counts,
    }


def _compute_doc_frequencies(
    load: _Loader, common: Broadcast, docs: pa.RecordBatch
) -> Columns:
    """Compute each document's token count for common pre-tokens and frequencies for rare ones."""
    pre_tokens = load().pre_tokens(docs["text"])
    encoded = pre_tokens.values.dictionary_encode()
    doc_range = np.arange(len(docs) + 1)
    packed_keys = np.sort(
        np.repeat(doc_range[:-1], lengths(pre_tokens)) << 32
        | encoded.indices.to_numpy()
    )
    starts, frequencies = find_runs(packed_keys)
    doc_indices, codes = np.divmod(packed_keys[starts], 1 << 32)

    common_indices = pc.index_in(
        encoded.dictionary, value_set=common.value["pre_token"]
    )
    piece_counts = (
        common.value["pieces"].take(common_indices).fill_null(0).to_numpy()[codes]
    )
    is_rare = piece_counts == 0
    rare_pre_tokens = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[is_rare]), frequencies[is_rare]],
        ["pre_token", "frequency"],
    )
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": pc.binary_length(docs["text"]),
        "common_tokens": np.bincount(
            doc_indices, frequencies * piece_counts, len(docs)
        ).astype(np.int64),
        "rare": to_list_array(
            np.searchsorted(doc_indices[is_rare], doc_range), rare_pre_tokens
        ),
    }
