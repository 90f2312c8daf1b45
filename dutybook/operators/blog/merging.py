"""Merge duplicate accounts into their survivors, subject to role and key constraints.

Each merge or move function adds ``outcome`` (``kept``, ``moved``, ``merged`` or ``refused``),
``broken_rule`` (set for rejected rows) and ``new_person_id`` (null for rejected rows).
``survivors`` maps each duplicate's ``person_id`` to a ``survivor_id`` and a ``to_reader`` flag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.operators.blog.accounts import find_duplicate_accounts
from dutybook.operators.blog.roles import get_reader_ids
from dutybook.operators.loading import VIOLATED_RULE
from dutybook.operators.skew import flag_matches, join_skewed, look_up


def find_survivors(people: DataFrame) -> DataFrame:
    """Map each duplicate account to its survivor and flag whether the survivor is a reader."""
    readers = get_reader_ids(people).toDF("survivor_id")
    return flag_matches(
        find_duplicate_accounts(people).drop("email_key"), readers, "to_reader"
    )


def merge_people(people: DataFrame, survivors: DataFrame) -> DataFrame:
    """Mark each duplicate account's row in ``people`` as merged."""
    return _assign_merge_outcome(
        look_up(people, survivors, "person_id"), F.lit(None), F.lit("merged")
    )


def move_addresses(addresses: DataFrame, survivors: DataFrame) -> DataFrame:
    """Reassign each duplicate's addresses to its survivor, provided the survivor is a reader."""
    rejection_reason = F.when(~F.col("to_reader"), "not_reader")
    return _assign_merge_outcome(
        look_up(addresses, survivors, "person_id"), rejection_reason, F.lit("moved")
    )


def move_links(authorship: DataFrame, survivors: DataFrame) -> DataFrame:
    """Reassign each duplicate's distinct authorship links to its survivor.

    A link is merged instead if a lower id in the same account group already links to the post.
    """
    links = look_up(authorship.distinct(), survivors, "person_id")
    survivor_ids = survivors.selectExpr("survivor_id AS person_id").distinct()
    survivor_links = join_skewed(authorship, survivor_ids, "person_id", "left_semi")
    group_links = links.drop("to_reader").union(
        survivor_links.withColumn("survivor_id", F.col("person_id"))
    )
    group_links = group_links.dropna()
    first_authors = group_links.groupBy("survivor_id", "post_id").agg(
        F.min("person_id").alias("holder")
    )
    with_first_author = look_up(links, first_authors, ["survivor_id", "post_id"])
    rejection_reason = F.when(F.col("to_reader"), "not_author").when(
        F.isnull("post_id"), "not_null"
    )
    accepted_outcome = F.when(F.col("holder") < F.col("person_id"), "merged").otherwise(
        "moved"
    )
    return _assign_merge_outcome(
        with_first_author, rejection_reason, accepted_outcome
    ).drop("holder")


def build_next_snapshot(merge_results: DataFrame) -> DataFrame:
    """Return the kept and moved rows with ``person_id`` set to ``new_person_id``."""
    retained = merge_results.filter("outcome IN ('kept', 'moved')")
    remapped = retained.withColumn("person_id", F.col("new_person_id"))
    return remapped.drop("outcome", "new_person_id", VIOLATED_RULE)


def _assign_merge_outcome(
    df: DataFrame, rejection_reason: Column, accepted_outcome: Column
) -> DataFrame:
    is_kept = F.isnull("survivor_id")
    violated_rule = F.when(~is_kept, rejection_reason).cast("string")
    outcome_cols = {
        "outcome": F.when(is_kept, "kept")
        .when(violated_rule.isNotNull(), "refused")
        .otherwise(accepted_outcome),
        "new_person_id": F.when(
            violated_rule.isNull(), F.coalesce("survivor_id", "person_id")
        ),
        VIOLATED_RULE: violated_rule,
    }
    return df.withColumns(outcome_cols).drop("survivor_id", "to_reader")
