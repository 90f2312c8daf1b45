"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dutybook.llm import jaccard_join, queries, signature_tree
from dutybook.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from dutybook.llm.shingles import Similarity
from dutybook.llm.signature_tree import Member, link_similar, list_similar
from tests.by_hand import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_prose,
    run_corpus_sql,
)
from tests.support import assert_tables_equal, collect_multiset, collect_tuples

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25
)


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    return 100 * len(left & right) >= threshold_pct * len(left | right) > 0


def members(indexed_sets) -> list[Member]:
    return [
        Member(member_id, np.array(sorted(tokens)))
        for member_id, tokens in indexed_sets
    ]


def reference_jaccard_clusters(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    pairs = combinations([entry for entry in shingle_sets if entry[0] is not None], 2)
    roots = find_component_roots(
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if is_similar(set_a, set_b, threshold_pct)
    )
    return [
        (doc_id, len(shingles), roots.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(SETS_STRATEGY, SETS_STRATEGY, st.sampled_from([50, 80, 100]))
def test_signature_tree_matches_brute_force(left, right, threshold_pct):
    left, right = list(enumerate(left)), list(enumerate(right, 100))
    for pairs, right_members in (
        (combinations(left, 2), None),
        (product(left, right), members(right)),
    ):
        edges = [
            (a, b)
            for (a, set_a), (b, set_b) in pairs
            if is_similar(set_a, set_b, threshold_pct)
        ]
        assert dict(
            link_similar(members(left), right_members, threshold_pct)
        ) == find_component_roots(edges)
        assert (
            sorted(
                pair[:2]
                for pair in list_similar(members(left), right_members, threshold_pct)
            )
            == edges
        )


@pytest.mark.parametrize("crowd_size", [2, 512])
def test_signature_tree_prunes_comparisons(crowd_size):
    token_sets = [{*(np.arange(50) + i // crowd_size * 50), -1 - i} for i in range(512)]
    with patch.object(
        signature_tree, "may_match", wraps=signature_tree.may_match
    ) as may_match_spy:
        roots = dict(link_similar(members(enumerate(token_sets)), None, 80))
    assert roots == {i: i - i % crowd_size for i in range(512) if i % crowd_size}
    assert may_match_spy.call_count < 10 * len(token_sets)


def test_handles_edge_cases_and_exact_threshold(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 30_000)
    words = [f"w{i}" for i in range(15)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 50),
        "ONE",
        "a  B",
        "A\nb",
        "É",
        "é",
    ]
    texts += [" ".join(words[:size]) for size in (4, 5, 8, 9, 12, 14)]
    rows = [
        *enumerate(texts, -3),
        (None, "one"),
        (50, "x y"),
        (50, "x y"),
        (50, "z"),
        (49, "z"),
    ]
    rows += [(51, "X Y")]
    groups_df = find_similar_groups(
        create_corpus_df(spark, rows, "component_id n_shingles block label root")
    )
    assert collect_multiset(groups_df) == collect_multiset(
        reference_jaccard_clusters(rows)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("tile_shingles", "common_shingles"), [(12, 0), (150, 1000)])
def test_finds_matches_across_tiles(spark, tile_shingles, common_shingles):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(17)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(7, 10))) for _ in range(220)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = reference_jaccard_clusters(rows, width=1)
    assert 20 < len({component_id for _, _, component_id in expected}) < 200
    groups_df = find_similar_groups(
        create_corpus_df(spark, rows), Similarity(1), tile_shingles, common_shingles
    )
    assert collect_multiset(groups_df) == collect_multiset(expected)


def test_lists_deduplicated_pairs_once_and_counts_all_links(spark):
    rng = random.Random(5)
    token_sets = [
        frozenset(rng.sample("abcdefghijklm", rng.randint(7, 10))) for _ in range(150)
    ]
    token_sets += [frozenset("stuvw"), frozenset("stuv"), frozenset("stuv")]
    rows = [*enumerate(map(" ".join, token_sets)), (None, "s t u v"), (900, None)]
    result = find_similar_pairs(
        create_corpus_df(spark, rows), Similarity(1), tile_shingles=100
    )
    assert collect_multiset(result.copies) == collect_multiset(
        [(doc_id, token_sets.index(tokens)) for doc_id, tokens in enumerate(token_sets)]
    )
    expected = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(sorted(set(map(token_sets.index, token_sets))), 2)
        if is_similar(token_sets[a], token_sets[b], 80)
    ]
    assert collect_multiset(result.pairs) == collect_multiset(expected)
    link_counts = [
        sum(is_similar(tokens, other, 80) for other in token_sets) - 1
        for tokens in token_sets
    ]
    assert collect_multiset(
        jaccard_join.count_links(result), "doc_id", "n_links"
    ) == collect_multiset(list(enumerate(link_counts)))


def test_clusters_long_texts_above_and_below_threshold(spark):
    rng = random.Random(4)
    words = generate_prose(rng, 12_000).split()
    starts = [rng.randrange(len(words)) for _ in range(150)]
    rows = list(
        enumerate(" ".join(words[start:][: rng.randint(500, 800)]) for start in starts)
    )
    expected = reference_jaccard_clusters(rows)
    assert 30 < len({component_id for _, _, component_id in expected}) < 130
    assert collect_multiset(
        find_similar_groups(create_corpus_df(spark, rows))
    ) == collect_multiset(expected)


def test_skips_tile_pairing_for_large_duplicate_clusters_and_boilerplate(spark):
    rng = random.Random(3)
    original = generate_prose(rng, 100)
    boilerplate = generate_prose(rng, 60)
    texts = [apply_random_edits(rng, original, 2) for _ in range(1000)] + [
        original
    ] * 1000
    texts += [f"{boilerplate} {generate_prose(rng, 30)}" for _ in range(1000)]
    with patch.object(jaccard_join, "_tile_pairs") as tile_pairs_mock:
        groups_df = find_similar_groups(
            create_corpus_df(spark, enumerate(texts)), tile_shingles=5000
        )
    component_ids = dict(collect_tuples(groups_df, "doc_id", "component_id"))
    assert component_ids == {
        doc_id: 0 if doc_id < 2000 else doc_id for doc_id in range(3000)
    }
    tile_pairs_mock.assert_not_called()


def test_keeps_one_row_per_group(spark):
    expected = [(1, "a b", "xx", None), (3, None, None, None), (4, "", None, None)]
    expected += [(None, "a b", None, None)]
    docs_df = create_corpus_df(
        spark, [*expected, expected[0], (2, "A  b")], "row component_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduped_df) == collect_multiset(
        [(*row, "extra", "extra") for row in expected]
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(
        queries.load_reference_sql("near_duplicate_groups"), sample_dir
    )
    assert_tables_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_handles_empty_input(spark):
    assert find_similar_groups(create_corpus_df(spark, [])).isEmpty()
    assert jaccard_join.count_links(
        find_similar_pairs(create_corpus_df(spark, []))
    ).isEmpty()
