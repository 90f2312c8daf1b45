"""Tests for splitting documents into pieces and bin-packing them into sequences."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dutybook.llm import queries
from dutybook.llm.packing import (
    BestFitPacker,
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
)
from tests.llm.corpus import create_corpus_df, compute_crc, make_edge_case_rows
from tests.support import collect_multiset, collect_tuples


def pieces_of(ids: list[int], capacity: int) -> list[tuple[int, int, list[int]]]:
    """Split token ids into (index, start, ids) pieces, with any remainder in the first piece."""
    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    spans = zip(starts, [*starts[1:], len(ids)])
    return [
        (piece_index, start, ids[start:end])
        for piece_index, (start, end) in enumerate(spans)
    ]


def check_sequence_lengths(layout, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the token counts."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(layout, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_packer_matches_naive_best_fit(lengths, open_bins):
    packer, free_capacities = BestFitPacker(12, open_bins), []
    for length in lengths:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=12
        )
        assert packer.place(length)[1] == 12 - best_fit
        if best_fit < 12:
            free_capacities.remove(best_fit)
        if best_fit > length:
            free_capacities = [
                *sorted(free_capacities, reverse=True)[: open_bins - 1],
                best_fit - length,
            ]


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="13 tokens"):
        BestFitPacker(12, 1).place(13)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_cases_round_trip_through_packed_sequences(spark, bpe_path, bpe_ids):
    pieces_df = split_into_pieces(
        create_corpus_df(spark, make_edge_case_rows(), "piece length ids offset"),
        bpe_path,
        0,
        64,
    )
    packed_df = pack_pieces(pieces_df, 1000, 64, open_bins=3)
    check_sequence_lengths(packed_df, 64)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_tuples(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (
            *piece,
            tuple(
                np.frombuffer(sequences[sequence_id], "<u4")[offset : offset + length]
            ),
        )
        for *piece, sequence_id, offset, length in placements
    ]
    expected = [
        (doc_id, piece_index, start, tuple(ids))
        for doc_id, text in make_edge_case_rows()
        for piece_index, start, ids in pieces_of([*bpe_ids(text), 0], 64)
    ]
    assert collect_multiset(actual) == collect_multiset(expected)
    assert collect_multiset(
        pack_pieces(pieces_df.repartition(5), 1000, 64, open_bins=3)
    ) == collect_multiset(packed_df)


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_rows, bpe_ids):
    layout = queries.packing_layout(spark, sample_dir).toArrow()
    expected = [
        (doc_id, piece_index, start, len(ids), compute_crc(ids))
        for doc_id, text in sample_rows
        for piece_index, start, ids in pieces_of([*bpe_ids(text), 0], 2048)
    ]
    assert collect_multiset(
        layout, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == collect_multiset(expected)
    sequence_lengths = check_sequence_lengths(layout, 2048)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_handles_empty_input(spark, bpe_path):
    assert pack_pieces(
        split_into_pieces(create_corpus_df(spark, []), bpe_path, 0), 0
    ).isEmpty()
