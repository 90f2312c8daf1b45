"""Tests for byte-level BPE and token counts, using the tokenizers library as the reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutybook.llm import queries
from dutybook.llm.byte_bpe import byte_bpe_loader
from dutybook.llm.token_counts import count_tokens, pre_token_pieces
from dutybook.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import FRAGMENTS, create_corpus_df, make_edge_case_rows
from tests.support import collect_multiset, collect_tuples


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=5)
)
def test_token_ids_match_reference_tokenizer(tokenizer, bpe_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(bpe_ids, texts))


@pytest.fixture(scope="module")
def tokenizer(bpe_path):
    return byte_bpe_loader(bpe_path)()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe_loader(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("common_pre_tokens", [0, 100, 100_000])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, bpe_path, bpe_ids, common_pre_tokens
):
    docs_df = create_corpus_df(
        spark, make_edge_case_rows(), "n_tokens row pre_token pieces"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(bpe_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(
        count_tokens(docs_df, bpe_path, common_pre_tokens)
    ) == collect_multiset(expected)


def test_pre_tokens_are_deduplicated(spark, bpe_path):
    pieces_df = pre_token_pieces(
        create_corpus_df(spark, [(1, "a zxq a"), (2, "a zxq")]), bpe_path
    )
    assert collect_multiset(pieces_df) == collect_multiset(
        [("a", 2, 1), (" zxq", 2, 3), (" a", 1, 1)]
    )


def test_invalid_utf8_counts_as_replacement_character(spark, bpe_path, bpe_ids):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff' AS string) AS text")
    assert collect_tuples(count_tokens(docs_df, bpe_path)) == [
        (1, 4, len(bpe_ids("a�")))
    ]


def test_sample_document_lengths_match_reference(
    spark, sample_dir, sample_rows, bpe_ids
):
    counts = [
        (doc_id, len(text.encode()), len(bpe_ids(text))) for doc_id, text in sample_rows
    ]
    expected = [(*row, row[2] > 1024) for row in counts]
    assert collect_multiset(
        queries.document_lengths(spark, sample_dir)
    ) == collect_multiset(expected)


def test_empty_input_returns_no_rows(spark, bpe_path):
    assert count_tokens(create_corpus_df(spark, []), bpe_path).isEmpty()
