"""Tests for the minimal perfect hash and the line deduplication built on it."""

import random
from collections import Counter

import numpy as np
import pytest

from dutybook.llm import line_dedup, queries
from dutybook.llm.line_dedup import LineIndex, drop_common_lines, compute_line_removals
from dutybook.llm.perfect_hash import CountTable
from tests.llm.corpus import create_corpus_df, make_edge_case_rows, run_corpus_sql
from tests.support import assert_tables_equal, collect_multiset


def reference_line_dedup(rows: list[tuple], min_docs: int) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    results = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_freq[normalize_line(line)] < min_docs
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect(size):
    rng = np.random.default_rng(size)
    keys, missing_keys = rng.integers(0, 1 << 64, (2, size, 2), np.uint64)
    counts = rng.integers(1, 60_000, size)
    table = CountTable.from_bytes(CountTable.build(keys, counts).to_bytes())
    assert sorted(table.indexes(keys)) == list(range(size))
    assert list(table.look_up(keys)) == list(counts)
    assert not table.look_up(missing_keys).any()
    assert 8 * table.bits.nbytes < 3.5 * size + 500


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="must differ"):
        CountTable.build(np.ones((2, 2), np.uint64), np.ones(2, int))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_cases_match_reference_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 50)
    rng = random.Random(1)
    lines = [
        *(f"line {i}" for i in range(150)),
        *["Menu", " MENU\r", "", " ", "É", "é "] * 9,
    ]
    rows = make_edge_case_rows() + [
        (doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(100, 200)
    ]
    rows += [(200, "twice\ntwice\ntwice"), (201, "twice")]
    docs_df = create_corpus_df(spark, rows, "n_lines key found rest asker")
    index = LineIndex.build(docs_df, min_docs=2, shard_lines=20)
    cleaned_df = compute_line_removals(docs_df, 3, index, broadcast_bytes)
    actual_df = cleaned_df.select("rest.doc_id", "n_lines", "n_dropped", "text")
    assert collect_multiset(actual_df) == collect_multiset(
        reference_line_dedup(rows, 3)
    )
    with pytest.raises(ValueError, match="2 or more"):
        compute_line_removals(docs_df, 1, index)


def test_full_index_stores_document_frequencies(spark):
    index = LineIndex.build(
        create_corpus_df(spark, [(1, "a\nA\nb"), (2, "a\n\nc")]), shard_lines=1
    )
    assert (len(index.hits), index.hits.sum()) == (3, 4)


def test_other_columns_pass_through(spark):
    docs_df = create_corpus_df(
        spark, [(1, "a\nb", "xx", "s"), (None, "a"), (3, None)], "rest n_dropped"
    )
    cleaned_df = drop_common_lines(docs_df, 2)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(1, "b", "xx", "s"), (None, "", None, None), (3, "", None, None)]
    assert collect_multiset(cleaned_df) == collect_multiset(
        [(*row, "extra", "extra") for row in expected]
    )


def test_handles_duplicate_and_mixed_case_column_names(spark):
    docs_df = create_corpus_df(spark, [(1, "a\nb"), (2, "a")]).selectExpr(
        "doc_id x", "text Text", "'y' x"
    )
    cleaned_df = drop_common_lines(docs_df, 2)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(map(tuple, cleaned_df.collect())) == [(1, "b", "y"), (2, "", "y")]
    assert sorted(
        tuple(row.rest) for row in compute_line_removals(docs_df).collect()
    ) == [(1, "y"), (2, "y")]


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(
        queries.load_reference_sql("common_line_removal"), sample_dir
    )
    assert_tables_equal(queries.common_line_removal(spark, sample_dir), expected)


def test_handles_empty_input(spark):
    assert compute_line_removals(create_corpus_df(spark, [])).isEmpty()
