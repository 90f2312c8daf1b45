"""Tests for the keyed permutation and the training shards written in permuted order."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dutybook.llm import queries
from dutybook.llm.feistel import Permutation
from dutybook.llm.training_order import read_sequences, write_training_order
from tests.llm.corpus import create_corpus_df, make_edge_case_rows
from tests.support import collect_multiset, collect_tuples

EOS_TOKEN_ID = 50256


def read_in_corpus_order(index, shard_dir) -> list[list[int]]:
    """Return the unpadded token IDs of each sequence in the original corpus order."""
    sequences = list(read_sequences(str(shard_dir)))
    entries = sorted(
        collect_tuples(index, "sequence_id", "slot", "n_tokens", "ids_crc32")
    )
    assert sorted(slot for _, slot, _, _ in entries) == list(range(len(sequences)))
    assert all(zlib.crc32(sequences[slot]) == crc for _, slot, _, crc in entries)
    return [sequences[slot][:n_tokens].tolist() for _, slot, n_tokens, _ in entries]


@given(st.integers(0, 600), st.text())
def test_permutation_is_bijective_for_any_size_and_key(size, key):
    permutation = Permutation(size, key)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_is_uncorrelated_across_indices_and_keys():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (Permutation(10**15, key).forward(indices) for key in "ab")
    assert (
        abs(
            np.corrcoef([indices[1:], permuted_a[1:], permuted_a[:-1], permuted_b[1:]])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError, match="0 to 4"):
        Permutation(5, "a").forward([5])


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path, bpe_path, bpe_ids):
    docs_df = create_corpus_df(spark, make_edge_case_rows(), "slot part ids")
    output_dir = tmp_path / "with space"
    index = write_training_order(
        docs_df, bpe_path, EOS_TOKEN_ID, "k", output_dir, 64, 100
    ).toArrow()
    tokens = [
        (doc_id, token)
        for doc_id, text in make_edge_case_rows()
        for token in [*bpe_ids(text), EOS_TOKEN_ID]
    ]
    sequences = read_in_corpus_order(index, output_dir)
    assert [token for ids in sequences for token in ids] == [
        token for _, token in tokens
    ]

    doc_ids_by_sequence = dict(collect_tuples(index, "sequence_id", "doc_ids"))
    for sequence_id, end in enumerate(np.cumsum(list(map(len, sequences)))):
        assert set(doc_ids_by_sequence[sequence_id]) == {
            doc_id for doc_id, _ in tokens[end - len(sequences[sequence_id]) : end]
        }
    shard_sizes = [shard.stat().st_size for shard in sorted(output_dir.glob("*.bin"))]
    assert (
        set(shard_sizes[:-1]) == {100 * 64 * 2}
        and sum(shard_sizes) == len(sequences) * 64 * 2
    )


def test_writes_and_reads_are_resumable(spark, tmp_path, bpe_path):
    def write_shards(key: str, dir_name: str):
        docs_df = create_corpus_df(spark, make_edge_case_rows()[-20:])
        return write_training_order(
            docs_df, bpe_path, EOS_TOKEN_ID, key, tmp_path / dir_name, 64, 100
        )

    index_df = write_shards("k", "whole")
    (tmp_path / "stopped").mkdir()
    for name in ("_run.json", "shard-00000001.bin"):
        (tmp_path / "stopped" / name).hardlink_to(tmp_path / "whole" / name)
    assert collect_multiset(
        write_shards("k", "stopped"), "slot", "ids_crc32"
    ) == collect_multiset(index_df, "slot", "ids_crc32")
    assert (tmp_path / "stopped/shard-00000001.bin").stat().st_nlink == 2

    all_sequences = list(read_sequences(f"{tmp_path}/whole"))
    assert np.array_equal(
        list(read_sequences(f"{tmp_path}/stopped", 130)), all_sequences[130:]
    )
    with pytest.raises(ValueError, match="new folder"):
        write_shards("another key", "whole")


def test_sample_shards_match_reference_tokens(
    spark, tmp_path, sample_dir, sample_rows, bpe_ids
):
    sequences = read_in_corpus_order(
        queries.training_shards(spark, sample_dir, tmp_path), tmp_path
    )
    expected = [
        token for _, text in sample_rows for token in [*bpe_ids(text), EOS_TOKEN_ID]
    ]
    assert [token for ids in sequences for token in ids] == expected


def test_empty_input_writes_no_sequences(spark, tmp_path, bpe_path):
    assert write_training_order(
        create_corpus_df(spark, []), bpe_path, EOS_TOKEN_ID, "k", tmp_path
    ).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []
