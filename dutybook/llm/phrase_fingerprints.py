"""Fingerprints that approximate compression-based text similarity without compressing.

Each text is parsed into its Lempel-Ziv dictionary, where each phrase is the shortest substring not
yet in the dictionary. Texts that compress well together share many phrases, and a bottom-k sketch
of the phrase hashes estimates that overlap (Raff and Nicholas, "An Alternative to NCD for Large
Sequences, Lempel-Ziv Jaccard Distance", 2017).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_digest

from dutybook.llm.batches import (
    Columns,
    to_list_array,
    select_id_and_text,
    lengths,
    map_batches_with_passthrough,
    map_slices,
    sizes_to_offsets,
    find_runs,
    slice_batches,
    make_text_udf,
    sanitize_text,
)

# The standard error of a similarity estimate is at most 0.5 / sqrt(SIGNATURE_SIZE).
SIGNATURE_SIZE = 256

# A dict used as an insertion-ordered set of phrases.
_Dictionary = dict[str, None]
_COMPARISON_SCHEMA = "fingerprint string, edited_fingerprint string, near_edited double, near_previous double"


def phrases(text: str) -> set[str]:
    """Return a text's Lempel-Ziv phrases, parsed by code point. A trailing duplicate is ignored."""
    return set(_parse_phrases(text, {}))


def signature(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return the full text's ``size`` smallest 32-bit phrase hashes, ascending; empty for null."""
    return make_text_udf(partial(_compute_signatures, size), "array<int>")(text)


def fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id``, ``signature`` and ``fingerprint`` for every row, regardless of its id.

    Identical texts have identical fingerprints, and a null or empty text has an empty one.
    Duplicate rows are preserved, long texts are not truncated, other columns are ignored, and empty
    input yields no rows.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        signatures = _compute_signatures(size, batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "signature": signatures,
            "fingerprint": _signatures_to_hex(signatures),
        }

    schema = "doc_id bigint, signature array<int>, fingerprint string"
    return map_slices(select_id_and_text(docs), fingerprint_batch, schema)


def compare_edits(df: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Compare each ``text`` with its ``edited`` version and, as a baseline, the previous text.

    Returns each row's other columns in ``rest``, its ``fingerprint`` and ``edited_fingerprint``,
    and the similarities ``near_edited`` and ``near_previous``. There is no shuffle: the previous
    text comes from the same partition, so ``near_previous`` is null for a partition's first row.
    Null texts are treated as empty, long texts are not truncated, column names cannot collide, and
    empty input yields no rows.
    """
    passthrough = df.drop("text", "edited")
    edited = sanitize_text("edited").alias("edited")
    texts = df.select(F.struct(passthrough["*"]).alias("rest"), sanitize_text(), edited)
    return map_batches_with_passthrough(
        texts, partial(_compare_in_order, size), _COMPARISON_SCHEMA
    )


def estimate_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their signatures.

    Two empty texts score 1, and an empty text scores 0 against any non-empty text.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    shared = F.array_intersect(sample, F.array_intersect(left, right))
    sample_size = F.least(F.size(F.array_union(left, right)), F.lit(size))
    return F.when(left == right, 1.0).otherwise(F.size(shared) / sample_size)


def _parse_phrases(text: str, initial_phrases: _Dictionary) -> _Dictionary:
    """Return a copy of ``initial_phrases`` extended with the new phrases in ``text``."""
    dictionary, phrase = initial_phrases.copy(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return dictionary


def _hash_phrases(dictionary: _Dictionary, start: int = 0) -> np.ndarray:
    digests = b"".join(map(xxh32_digest, islice(dictionary, start, None)))
    return np.frombuffer(digests, ">i4").astype(np.int32)


def _bottom_k_hashes(size: int, *hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(np.concatenate(hashes))
    return np.concatenate(
        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]][: size - 1]]
    )


def _signatures_to_arrow(signatures: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        sizes_to_offsets(list(map(len, signatures))), np.concatenate(signatures)
    )


def _compute_signatures(size: int, texts: pa.Array) -> pa.ListArray:
    return _signatures_to_arrow(
        [
            _bottom_k_hashes(size, _hash_phrases(_parse_phrases(text, {})))
            for text in texts.to_pylist()
        ]
    )


def _compute_version_signatures(size: int, text: str, edited: str) -> list[np.ndarray]:
    """Return both signatures. The parser has no lookahead, so the common prefix is parsed once."""
    prefix_len = bisect_left(
        range(len(text)), True, key=lambda i: text[: i + 1] != edited[: i + 1]
    )
    prefix_phrases = _parse_phrases(text[:prefix_len], {})
    parsed_len = sum(map(len, prefix_phrases))
    prefix_hashes = _hash_phrases(prefix_phrases)
    dictionaries = (
        _parse_phrases(version[parsed_len:], prefix_phrases)
        for version in (text, edited)
    )
    return [
        _bottom_k_hashes(
            size, prefix_hashes, _hash_phrases(dictionary, len(prefix_phrases))
        )
        for dictionary in dictionaries
    ]


def _signatures_to_hex(signatures: pa.ListArray) -> list[str]:
    """Encode each signature as a hex string with eight digits per hash."""
    return [
        hashes.values.to_numpy().astype(">i4").tobytes().hex() for hashes in signatures
    ]


def _estimate_similarities(
    size: int, left: pa.ListArray, right: pa.ListArray
) -> pa.Array:
    """Compute ``estimate_similarity`` for a batch, to avoid sending signatures back to Spark."""
    # Each key packs the pair index in the high bits, plus a signed 32-bit hash.
    pair_bases = np.arange(len(left) + 1) << 32
    keys = [
        np.repeat(pair_bases[:-1], lengths(side)) + side.flatten()
        for side in (left, right)
    ]
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts, run_lengths = find_runs(sorted_keys)
    offsets = np.searchsorted(sorted_keys[run_starts], pair_bases - (1 << 31))
    sample_sizes = np.minimum(np.diff(offsets), size)
    shared_cumsum = sizes_to_offsets(run_lengths - 1)
    n_shared = shared_cumsum[offsets[:-1] + sample_sizes] - shared_cumsum[offsets[:-1]]
    similarities = np.divide(
        n_shared, sample_sizes, out=np.ones(len(left)), where=sample_sizes > 0
    )
    return pa.array(similarities, mask=np.asarray(right.is_null()))


def _compare_in_order(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    previous_sig = pa.nulls(1, pa.list_(pa.int32()))
    for batch in slice_batches(batches):
        versions = batch["text"].to_pylist(), batch["edited"].to_pylist()
        text_sigs, edited_sigs = map(
            _signatures_to_arrow,
            zip(*map(partial(_compute_version_signatures, size), *versions)),
        )
        yield {
            "rest": batch["rest"],
            "fingerprint": _signatures_to_hex(text_sigs),
            "edited_fingerprint": _signatures_to_hex(edited_sigs),
            "near_edited": _estimate_similarities(size, text_sigs, edited_sigs),
            "near_previous": _estimate_similarities(
                size, text_sigs, pa.concat_arrays([previous_sig, text_sigs[:-1]])
            ),
        }
        previous_sig = text_sigs[-1:]
