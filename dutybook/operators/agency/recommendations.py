"""Worker recommendations for homes, based on substitution history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.operators.numbering import get_next_id
from dutybook.operators.running import add_window_measures, total
from dutybook.operators.skew import join_skewed, repeat_rows
from dutybook.sources.scratch import stage


def recommend_workers(
    visits: DataFrame, train_before: date, choices: int = 5
) -> DataFrame:
    """Recommend the top ``choices`` new workers for each home served before ``train_before``.

    Workers who share homes tend to cover the same streets. Each home links its primary worker to
    each of its other workers, so the row count is linear in a home's workers, not quadratic.
    A candidate's score is their highest share of the links of any of the home's workers.
    Workers without such a link rank last, in descending order of homes served.

    Each worker has a ranked affinity list, and a global popularity list is the fallback. For a home
    with n past workers, the best new ones are in the top n + ``choices`` of each relevant list, so
    the result is exact without a cross join of homes and workers.
    """
    history = visits.filter(F.col("done") & (F.col("visit_date") < train_before))
    pairs = stage(
        history.groupBy("home_id", "worker_id")
        .agg(F.count("*").alias("visits"))
        .dropna()
    )
    home_counts = pairs.groupBy("worker_id").agg(F.count("*").alias("homes"))

    # Affinity lists are keyed by worker id; the global list uses an id that no worker has.
    global_list_id = F.lit(get_next_id(pairs, "worker_id")).alias("list_id")
    popularity = home_counts.select(
        global_list_id, "worker_id", (-1 / F.col("homes")).alias("score")
    )
    lists = stage(_build_affinity_lists(pairs, home_counts).unionByName(popularity))
    ranked = add_window_measures(
        lists, ["list_id"], [F.desc("score"), "worker_id"], place=total(F.lit(1))
    )

    depths = pairs.groupBy("home_id").agg((F.count("*") + choices).alias("depth"))
    home_lists = join_skewed(
        pairs.selectExpr("home_id", "worker_id AS list_id"), depths, "home_id"
    )
    lengths = lists.groupBy("list_id").agg(F.count("*").alias("length"))
    lookups = join_skewed(
        home_lists.unionByName(depths.select("*", global_list_id)), lengths, "list_id"
    )
    positions = repeat_rows(lookups, F.least("depth", "length"), "place")

    candidates = join_skewed(positions, ranked, ["list_id", "place"])
    scored = candidates.groupBy("home_id", "worker_id").agg(
        F.max("score").alias("score")
    )
    unseen = scored.join(pairs, ["home_id", "worker_id"], "left_anti")
    rank_window = Window.partitionBy("home_id").orderBy(F.desc("score"), "worker_id")
    recommendations = unseen.select(
        "home_id", F.row_number().over(rank_window).alias("choice_no"), "worker_id"
    )
    return recommendations.filter(F.col("choice_no") <= choices)


def _build_affinity_lists(pairs: DataFrame, home_counts: DataFrame) -> DataFrame:
    """Return each worker's linked workers, scored by their share of that worker's links.

    A home's primary worker is its most frequent one, penalized by the number of homes they serve,
    so that a shared pool account doesn't become the primary worker of every home.
    """
    primary_score = F.struct(F.col("visits") / F.sqrt("homes"), "worker_id")
    primary_workers = (
        join_skewed(pairs, home_counts, "worker_id")
        .groupBy("home_id")
        .agg(F.max_by("worker_id", primary_score).alias("regular"))
    )
    substitutes = join_skewed(pairs, primary_workers, "home_id").filter(
        "worker_id <> regular"
    )
    symmetric_links = (
        "stack(2, regular, worker_id, worker_id, regular) AS (list_id, worker_id)"
    )
    link_counts = (
        substitutes.selectExpr(symmetric_links).groupBy("list_id", "worker_id").count()
    )
    link_totals = link_counts.groupBy("list_id").agg(F.sum("count").alias("all_ties"))
    share = (F.col("count") / F.col("all_ties")).alias("score")
    return join_skewed(link_counts, link_totals, "list_id").select(
        "list_id", "worker_id", share
    )
