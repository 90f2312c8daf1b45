"""Tests that the generic skew-aware operators match their naive equivalents."""

import random
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dutybook.operators import grouping, running, skew
from dutybook.operators.blog import network
from dutybook.operators.components import connected_components
from dutybook.operators.numbering import SLICE_ID, assign_ids, sort_into_slices
from dutybook.operators.spelling import find_fuzzy_matches
from tests.by_hand import edit_distance, find_component_roots
from tests.support import (
    collect_multiset,
    create_df,
    collect_tuples,
    get_physical_plan,
    settings,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which have key 0."""
    return spark.range(3_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "pmod(hash(id), 100) AS value"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_and_sorted_regardless_of_partitioning(
    lopsided, partitions
):
    numbered_df = assign_ids(
        lopsided.repartition(partitions), [F.desc("value"), "id"], "no", start=10
    )
    sorted_rows = sorted(
        collect_tuples(lopsided, "value", "id"), key=lambda row: (-row[0], row[1])
    )
    assert collect_tuples(numbered_df, "no", "id") == [
        (row_number, row[1]) for row_number, row in enumerate(sorted_rows, 10)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_id_blocks_are_contiguous(lopsided):
    block_sizes = [value for (value,) in collect_tuples(lopsided, "value")]
    numbered_df = assign_ids(lopsided, ["id"], "first", block="value")
    assert collect_multiset(numbered_df, "id", "first") == collect_multiset(
        list(enumerate(accumulate([1, *block_sizes[:-1]])))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sort_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(4_000, numPartitions=16).select(
        F.lit("same").alias("value")
    )
    slice_sizes = collect_tuples(
        sort_into_slices(duplicates_df, ["value"]).groupBy(SLICE_ID).count(), "count"
    )
    assert max(slice_sizes) <= (1_000,)
    assert collect_multiset(
        assign_ids(duplicates_df, ["value"], "no"), "no"
    ) == collect_multiset([(i,) for i in range(1, 4_001)])


def test_only_keys_above_threshold_are_hot(spark, lopsided):
    assert skew.find_hot_keys(lopsided, "key") is None
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "400"}):
        hot_df = lopsided.filter(skew.find_hot_keys(lopsided, "key"))
    assert collect_tuples(hot_df.select("key").distinct()) == [(0,)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_window_measures_match_native_window_functions(lopsided):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    actual_df = running.add_window_measures(
        lopsided,
        ["key"],
        ["id"],
        total=running.total(value),
        highest=running.preceding_max(value),
        following=running.next_value(value),
    )
    expected_df = lopsided.select(
        "*",
        F.sum(value).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead(value).over(window),
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, lopsided, how):
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    key_counts_df = lopsided.filter("key < 500").groupBy("key").count()
    with settings(spark, low_threshold_conf):
        result_df = (
            skew.join_skewed(lopsided, key_counts_df, "key", how).groupBy("key").sum()
        )
        rows = [tuple(row) for row in result_df.collect()]
        assert "skew=true" in get_physical_plan(result_df)
    assert collect_multiset(rows) == collect_multiset(
        lopsided.join(key_counts_df, "key", how).groupBy("key").sum(),
        *result_df.columns,
    )


def test_skewed_join_matches_int_and_bigint_keys(spark):
    int_df = create_df(spark, "key int", [(1,), (-2,), (None,)])
    bigint_df = create_df(
        spark, "key bigint, name string", [(-2, "two"), (2**40, "far"), (None, "none")]
    )
    assert collect_multiset(skew.look_up(int_df, bigint_df, "key")) == collect_multiset(
        [(1, None), (-2, "two"), (None, None)]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_repeat_rows_distributes_large_count_across_partitions(spark):
    df = create_df(spark, "times int", [(-1,), (0,), (None,), (1,), (101,)])
    repeated_df = skew.repeat_rows(df, F.col("times"))
    assert collect_multiset(repeated_df) == collect_multiset(
        [(1, 1)] + [(101, i) for i in range(1, 102)]
    )
    assert repeated_df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.usefixtures("as_on_a_cluster")
def test_concat_ordered_preserves_order_for_hot_keys(lopsided):
    texts_df = lopsided.withColumn(
        "text", F.expr("CASE WHEN value > 9 THEN string(id) END")
    )
    expected = {}
    for key, text in collect_tuples(texts_df.dropna(), "key", "text"):
        expected[key] = f"{expected[key]}, {text}" if key in expected else text
    concatenated_df = grouping.concat_ordered(
        texts_df.repartition(5), "key", "id", "text", ", ", lopsided
    )
    assert dict(collect_tuples(concatenated_df)) == expected


def test_tiled_self_join_emits_each_ordered_pair_once(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TILE_MEMBERS", 4)
    members = [(1, member) for member in range(19)] + [(2, 0), (2, 1), (3, 0)]
    members_df = grouping.with_group_size(
        create_df(spark, "team int, member int", members), "team"
    )
    pairs_df = grouping.pair_with_group_members(
        members_df, members_df, "team", "member"
    )
    expected = [(a[0], a[1], b[1]) for a, b in permutations(members, 2) if a[0] == b[0]]
    assert collect_multiset(pairs_df, "team", "member", "fellow") == collect_multiset(
        expected
    )


@pytest.mark.parametrize("small_post_authors", [1, 4, 100])
def test_coauthor_counts_are_independent_of_small_post_threshold(
    spark, monkeypatch, small_post_authors
):
    monkeypatch.setattr(network, "SMALL_POST_AUTHORS", small_post_authors)
    rng = random.Random(3)
    posts = [rng.sample(range(70), rng.choice([2, 2, 3, 4, 5, 20])) for _ in range(25)]
    authorship_rows = [
        (person_id, post_id)
        for post_id, authors in enumerate(posts)
        for person_id in authors
    ]
    expected = {
        person_id: len(
            {
                author_id
                for authors in posts
                if person_id in authors
                for author_id in authors
            }
        )
        - 1
        for person_id, _ in authorship_rows
    }
    pagerank_df = network.compute_author_pagerank(
        create_df(spark, "authorship", authorship_rows), iterations=0
    )
    assert dict(collect_tuples(pagerank_df, "person_id", "coauthors")) == expected


def test_pagerank_avoids_pair_explosion_with_50000_shared_authors(spark):
    authorship_df = spark.range(3).selectExpr(
        "explode(sequence(1000 * id, 1000 * id + 51999)) AS person_id", "id AS post_id"
    )
    counts = collect_multiset(
        network.compute_author_pagerank(authorship_df, iterations=1), "coauthors"
    )
    assert counts == {(51_999,): 2000, (52_999,): 2000, (53_999,): 50_000}


def test_connected_components_handles_long_chains_and_hub(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1_000, 1_400), 400)
    edges = list(zip(shuffled_nodes, shuffled_nodes[1:])) + [
        (node, node + 1) for node in range(-100, 100)
    ]
    edges += [(2_500, node) for node in range(2_000, 2_600)] + [(7_000, 7_000)]
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(150)
    ]
    components_df = connected_components(
        create_df(spark, "one bigint, other bigint", edges + [(None, 5)])
    )
    assert collect_multiset(components_df) == collect_multiset(
        list(find_component_roots(edges).items())
    )


@pytest.mark.parametrize("few", [0, 30, 1_000])
def test_fuzzy_match_clusters_match_brute_force(spark, few):
    rng = random.Random(few)
    spellings = set()
    for _ in range(220):
        chars = "".join(rng.choices("abc é🧹", k=rng.randint(1, 9)))
        spellings.add((rng.randrange(3), rng.choice(["", "rua das flores "]) + chars))
    rows = [(row_id, *spelling) for row_id, spelling in enumerate(sorted(spellings))]
    expected_pairs = [
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and edit_distance(left[2], right[2]) <= 2
    ]
    matches_df = find_fuzzy_matches(
        create_df(spark, "id bigint, block int, text string", rows), few
    )
    assert len(set(find_component_roots(expected_pairs).values())) > 5
    assert find_component_roots(collect_tuples(matches_df)) == find_component_roots(
        expected_pairs
    )
