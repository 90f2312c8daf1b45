"""Tests for the backtracking encoder and the decoder against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutybook.llm import queries
from dutybook.llm.backtracking import PieceModel
from dutybook.llm.piece_encoding import decode, encode, round_trip
from tests.llm.corpus import FRAGMENTS, create_corpus_df, make_edge_case_rows
from tests.support import collect_multiset

# Control tokens, spaces, a word, and byte pieces that decode to é, ▁ or invalid UTF-8.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 259, 28705, 264, 35, 198, 172, 229, 153, 132]


@pytest.fixture(scope="module")
def model(piece_path) -> PieceModel:
    return PieceModel(Path(piece_path).read_bytes())


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=5)
)
def test_encode_matches_sentencepiece(model, piece_library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == piece_library.encode(texts)


def test_merge_tie_breaking_matches_sentencepiece(model, piece_library):
    texts = [
        char * size + suffix
        for char in " -a=."
        for size in range(70)
        for suffix in ("", "the")
    ]
    assert model.encode(pa.array(texts)).to_pylist() == piece_library.encode(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31_999), min_size=1)
)
def test_decode_matches_sentencepiece(model, piece_library, ids):
    assert model.decode(pa.array([ids, []])) == [piece_library.decode(ids), ""]


def test_edge_cases_round_trip(spark, piece_path, piece_library):
    encoded_df = encode(
        create_corpus_df(spark, make_edge_case_rows(), "ids"), piece_path, begin=True
    )
    expected_ids = [
        (doc_id, (1, *piece_library.encode(text or ""), 2))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(
        [(doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()]
    ) == collect_multiset(expected_ids)
    expected_texts = [
        (doc_id, (text or "").replace("▁", " "))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(decode(encoded_df, piece_path)) == collect_multiset(
        expected_texts
    )


def test_decode_ignores_null_ids(spark, piece_path):
    encoded_df = spark.sql(
        "VALUES (1, array(264, NULL)), (2, NULL) AS given(doc_id, ids)"
    )
    assert collect_multiset(decode(encoded_df, piece_path)) == collect_multiset(
        [(1, "a"), (2, "")]
    )


def test_sample_matches_sentencepiece(spark, sample_dir, sample_rows, piece_library):
    def reference_round_trip(text: str) -> tuple:
        ids = piece_library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), piece_library.decode(ids))
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    expected = [(doc_id, *reference_round_trip(text)) for doc_id, text in sample_rows]
    assert collect_multiset(
        queries.piece_round_trip(spark, sample_dir)
    ) == collect_multiset(expected)


def test_handles_empty_input(spark, piece_path):
    assert round_trip(create_corpus_df(spark, []), piece_path).isEmpty()
