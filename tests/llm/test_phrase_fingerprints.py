"""Tests for Lempel-Ziv phrase extraction, signatures and similarity estimation."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_digest

from dutybook.llm.phrase_fingerprints import (
    compare_edits,
    fingerprints,
    estimate_similarity,
    phrases,
    signature,
)
from tests.llm.corpus import create_corpus_df, make_edge_case_rows, generate_prose
from tests.support import collect_multiset, create_df, collect_tuples, settings


def test_each_phrase_is_shortest_unseen_substring():
    assert phrases("aababcabcda😀ab") == {"a", "ab", "abc", "abcd", "a😀"}
    assert phrases("") == set()


def test_edge_case_fingerprints_are_smallest_phrase_hashes(spark):
    def reference_fingerprint(text: str | None) -> str:
        hashes = {xxh32_digest(phrase.encode()) for phrase in phrases(text or "")}
        return b"".join(
            sorted(hashes, key=lambda digest: int.from_bytes(digest, signed=True))[:16]
        ).hex()

    fingerprints_df = fingerprints(
        create_corpus_df(spark, make_edge_case_rows(), "signature fingerprint"), size=16
    )
    assert collect_multiset(
        fingerprints_df, "doc_id", "fingerprint"
    ) == collect_multiset(
        [
            (doc_id, reference_fingerprint(text))
            for doc_id, text in make_edge_case_rows()
        ]
    )


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    rng = random.Random(1)
    text = generate_prose(rng, 3000)
    other_text = generate_prose(rng, 3000)
    edits = [
        text[:split_at] + other_text[split_at:]
        for split_at in (0, 5000, 12_000, 18_000)
    ]
    pairs = [
        *((text, edit) for edit in edits),
        ("abc", "abd"),
        (text, text),
        ("", "a"),
        (None, ""),
    ]
    signatures_df = create_df(spark, "one string, other string", pairs).select(
        signature(F.col("one")).alias("one"), signature(F.col("other")).alias("other")
    )
    estimates = [
        value
        for (value,) in collect_tuples(
            signatures_df.select(estimate_similarity(F.col("one"), F.col("other")))
        )
    ]
    text_phrases = phrases(text)
    exact_jaccard = [
        len(text_phrases & edit_phrases) / len(text_phrases | edit_phrases)
        for edit_phrases in map(phrases, edits)
    ]
    assert estimates[:4] == pytest.approx(exact_jaccard, abs=0.08)
    assert estimates[4:] == [0.5, 1, 0, 1]


def test_compares_text_with_edited_version_and_previous_row(spark):
    rows = [
        (1, "abc", "abd"),
        (2, "abd", None),
        (3, None, ""),
        (4, "", "x"),
        (5, "x", "x"),
    ]
    edits_df = create_df(spark, "own int, text string, edited string", rows).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_tuples(
            compare_edits(edits_df).select("rest.own", "near_edited", "near_previous")
        )
    assert actual == [(1, 0.5, None), (2, 0, 0.5), (3, 1, 0), (4, 0, 1), (5, 1, 0)]


def test_compare_edits_matches_independently_computed_signatures(spark):
    rng = random.Random(2)

    def generate_text() -> str:
        return "".join(rng.choices("ab😀", k=rng.choice([0, 1, 2, 7, 40, 900])))

    prefixes = [generate_text() for _ in range(300)]
    versions = [
        (prefix + generate_text(), prefix + generate_text()) for prefix in prefixes
    ]
    edits_df = create_df(spark, "text string, edited string", versions)
    compared_df = compare_edits(
        edits_df.select("*", F.array("text", "edited").alias("texts")), size=64
    )
    texts = sorted({text for pair in versions for text in pair})
    fingerprints_df = fingerprints(create_corpus_df(spark, enumerate(texts)), size=64)
    expected = {
        texts[doc_id]: fingerprint
        for doc_id, fingerprint in collect_tuples(
            fingerprints_df, "doc_id", "fingerprint"
        )
    }
    actual = collect_tuples(
        compared_df.select("rest.texts", "fingerprint", "edited_fingerprint")
    )
    assert len(actual) == len(versions)
    for (text, edited), fingerprint, edited_fingerprint in actual:
        assert (fingerprint, edited_fingerprint) == (expected[text], expected[edited])
    expected_similarity = estimate_similarity(
        signature(F.col("text"), 64), signature(F.col("edited"), 64), 64
    )
    assert collect_tuples(compared_df, "near_edited") == collect_tuples(
        edits_df.select(expected_similarity)
    )


def test_handles_empty_input(spark):
    assert fingerprints(create_corpus_df(spark, [])).isEmpty()
