"""Tests for Arrow batch slicing and the helpers that process the slices."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from dutybook.llm import batches, vocabulary
from dutybook.llm.frequent import collect_most_frequent
from dutybook.llm.words import TokenizedTexts
from tests.llm.corpus import split_words
from tests.support import create_df


def test_slices_preserve_rows_and_contain_at_most_one_large_text(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", "", "efgh", "ijkl", "m" * 50, "n", "o" * 50, ""]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in batches.slice_batches([batch])
    ]
    assert [text for batch_slice in slices for text in batch_slice] == texts
    assert all(len("".join(batch_slice[:-1])) < 10 for batch_slice in slices)


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c aé😀")))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    expected = [(i, word) for i, text in enumerate(texts) for word in split_words(text)]
    assert (
        list(
            zip(
                tokenized.owners, tokenized.vocabulary.take(tokenized.codes).to_pylist()
            )
        )
        == expected
    )


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 60)
    cache_misses = []
    encoder = vocabulary.CachedWordEncoder(
        lambda word: cache_misses.append(word) or list(word.encode())
    )
    for words in (["a", "b", "a"], ["b", "cc", "dd", "ee", "ff"], ["ff", "a"]):
        assert encoder.encode(pa.array([words, []])).to_pylist() == [
            list("".join(words).encode()),
            [],
        ]
    assert (cache_misses.count("a"), cache_misses.count("ff")) == (1, 2)


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = create_df(spark, "n bigint", [(n,) for n in (1, 1, 1, 5, 5, 900)])
    top_counts = [
        sorted(collect_most_frequent(counts_df, "n", limit)["n"].to_pylist())
        for limit in (0, 2, 5, 6)
    ]
    assert top_counts == [[], [900], [5, 5, 900], [1, 1, 1, 5, 5, 900]]
