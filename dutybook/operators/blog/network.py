"""Coauthorship graph analysis.

A post with n authors implies n² pairs. Only ``find_coauthor_pairs`` has to enumerate them; the
other operators treat the post as a hub node and do O(n) work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.operators.blog.reports import deduplicate_authorship
from dutybook.operators.components import label_components
from dutybook.operators.grouping import (
    find_duplicate_values,
    pair_with_group_members,
    with_group_size,
)
from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import Scratch, stage

# Checkpoint scores at this iteration interval to truncate lineage and limit recomputation.
ITERATIONS_PER_STAGE = 5
# When counting coauthors, enumerate author pairs only for posts with at most this many authors.
SMALL_POST_AUTHORS = 32


def _get_coauthored_links(authorship: DataFrame) -> DataFrame:
    """Return distinct links to multi-author posts, with the author count as ``group_size``."""
    return with_group_size(deduplicate_authorship(authorship), "post_id").filter(
        "group_size > 1"
    )


def find_coauthor_pairs(authorship: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each coauthor pair with its common post count and latest publication time.

    Only posts present in ``posts`` are considered.
    """
    distinct_links = deduplicate_authorship(authorship)
    author_counts = distinct_links.groupBy("post_id").agg(
        F.count("*").alias("group_size")
    )
    coauthored_posts = author_counts.filter("group_size > 1").join(posts, "post_id")
    links = join_skewed(distinct_links, coauthored_posts, "post_id")
    pairs = pair_with_group_members(links, links, "post_id", "person_id").filter(
        "person_id < fellow"
    )
    pair_cols = [
        F.col("person_id").alias("person_a"),
        F.col("fellow").alias("person_b"),
    ]
    return pairs.groupBy(*pair_cols).agg(
        F.count("*").alias("common_posts"),
        F.max("published_at").alias("last_published_at"),
    )


def find_coauthor_groups(authorship: DataFrame) -> DataFrame:
    """Label each author with their connected component in the coauthorship graph."""
    links = authorship.select("person_id", "post_id").dropna()
    first_author_edges = find_duplicate_values(links, ["post_id"], "person_id")
    components = label_components(
        first_author_edges.select("person_id", "first_row_id"), "person_id"
    )
    authors = links.select("person_id").distinct().join(components, "person_id", "left")
    return authors.withColumn("group_id", F.coalesce("group_id", "person_id")).fillna(1)


def compute_author_pagerank(
    authorship: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over coauthors, weighted by common posts, and each person's coauthor count."""
    with Scratch(authorship.sparkSession) as scratch:
        links = scratch.stage(_get_coauthored_links(authorship))
        weights = scratch.stage(_build_transition_weights(links))
        scores = weights.filter("own").select("person_id", F.lit(1.0).alias("score"))
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_STAGE == 0:
                scores = scratch.stage(scores)
            scores = _propagate_scores(scores, weights, damping)
        return stage(_count_coauthors(links, scratch).join(scores, "person_id"))


def _build_transition_weights(links: DataFrame) -> DataFrame:
    """Return the outgoing (``gives``) and incoming (``takes``) weights for each person and hub.

    A person sends score / weighted degree to each of their posts and receives each post's total.
    That total includes their own contribution, which a per-person hub (``own``) subtracts.
    """
    author_weights = links.groupBy("person_id").agg(
        (1 / F.sum(F.col("group_size") - 1)).alias("gives"), F.count("*").alias("posts")
    )
    post_edges = join_skewed(links, author_weights, "person_id").selectExpr(
        "person_id", "post_id AS hub", "false AS own", "gives", "1 AS takes"
    )
    self_edges = author_weights.selectExpr(
        "person_id", "person_id AS hub", "true AS own", "gives", "-posts AS takes"
    )
    return post_edges.unionByName(self_edges)


def _propagate_scores(
    scores: DataFrame, weights: DataFrame, damping: float
) -> DataFrame:
    scored_edges = join_skewed(weights, scores, "person_id")
    hub_totals = scored_edges.groupBy("hub", "own").agg(
        F.sum(F.col("score") * F.col("gives")).alias("pooled")
    )
    incoming_score = F.sum(F.col("pooled") * F.col("takes"))
    by_person = join_skewed(weights, hub_totals, ["hub", "own"]).groupBy("person_id")
    return by_person.agg((1 - damping + damping * incoming_score).alias("score"))


def _count_coauthors(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Count distinct coauthors per person without enumerating author pairs for large posts.

    Coauthors on a person's main (largest) post are counted directly. People with the same set of
    large posts form a group (``circle``), and one representative per group is used to find the
    groups reached through its other large posts. Only small posts are expanded per person.
    """
    is_large = F.col("group_size") > SMALL_POST_AUTHORS
    main_posts = links.groupBy("person_id").agg(
        F.max(F.struct("group_size", "post_id")).alias("main")
    )
    groups = scratch.stage(_group_by_post_set(links.filter(is_large)))
    group_sizes = groups.groupBy(F.col("circle").alias("fellow")).agg(
        F.count("*").alias("size")
    )

    representatives = groups.filter("person_id = circle")
    representative_links = join_skewed(
        links.filter(is_large), representatives, "person_id", "left_semi"
    )
    representative_links = with_group_size(
        representative_links.drop("group_size"), "post_id"
    )
    adjacent_groups = scratch.stage(
        _find_coauthors_outside_main_post(representative_links, links, main_posts).toDF(
            "circle", "fellow"
        )
    )
    adjacent_counts = (
        join_skewed(adjacent_groups, group_sizes, "fellow")
        .groupBy("circle")
        .sum("size")
    )

    small_post_pairs = look_up(
        _find_coauthors_outside_main_post(links.filter(~is_large), links, main_posts),
        groups,
        "person_id",
    )
    small_post_pairs = look_up(
        small_post_pairs, groups.toDF("fellow", "other"), "fellow"
    )
    uncounted_pairs = join_skewed(
        small_post_pairs,
        adjacent_groups.toDF("circle", "other"),
        ["circle", "other"],
        "left_anti",
    )
    counts = (
        main_posts.select(
            "person_id", (F.col("main.group_size") - 1).alias("coauthors")
        )
        .union(join_skewed(groups, adjacent_counts, "circle").drop("circle"))
        .union(uncounted_pairs.select("person_id", F.lit(1)))
    )
    return counts.groupBy("person_id").agg(F.sum("coauthors").alias("coauthors"))


def _group_by_post_set(links: DataFrame) -> DataFrame:
    """Group people by a 128-bit hash of their post set, with the group's lowest id as ``circle``."""
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "post_id")) for seed in range(2)]
    fingerprints = links.groupBy("person_id").agg(F.array(*hash_parts).alias("posts"))
    group_ids = fingerprints.groupBy("posts").agg(F.min("person_id").alias("circle"))
    return join_skewed(fingerprints, group_ids, "posts").select("person_id", "circle")


def _find_coauthors_outside_main_post(
    candidate_links: DataFrame, all_links: DataFrame, main_posts: DataFrame
) -> DataFrame:
    """Return each person's coauthors (``fellow``) in ``candidate_links`` not on their main post."""
    non_main_links = join_skewed(candidate_links, main_posts, "person_id").filter(
        "post_id <> main.post_id"
    )
    pairs = pair_with_group_members(
        non_main_links, candidate_links, "post_id", "person_id"
    )
    post_authors = all_links.select(F.col("person_id").alias("fellow"), "post_id")
    candidate_pairs = pairs.select("person_id", "fellow", "main.post_id").distinct()
    return join_skewed(
        candidate_pairs, post_authors, ["fellow", "post_id"], "left_anti"
    ).drop("post_id")
