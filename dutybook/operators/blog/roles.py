"""Role checks: only readers have addresses, readers can't be authors, only shared posts have authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.catalog import IS_READER
from dutybook.operators.skew import flag_matches, look_up


def get_reader_ids(people: DataFrame) -> DataFrame:
    """Return the ``person_id`` of every reader."""
    return people.filter(IS_READER).select("person_id")


def flag_readers(df: DataFrame, people: DataFrame) -> DataFrame:
    """Add ``is_reader``, which is false for a null or unknown ``person_id``."""
    return flag_matches(df, get_reader_ids(people), "is_reader")


def flag_shared_posts(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the post's ``is_shared``, which is null for a null or unknown ``post_id``."""
    return look_up(df, posts.select("post_id", "is_shared"), "post_id")


def check_address_owner(addresses: DataFrame, people: DataFrame) -> DataFrame:
    """Return addresses that don't belong to a reader, with a ``reason`` column."""
    roles = people.select(
        "person_id", F.expr(IS_READER).eqNullSafe(True).alias("is_reader")
    )
    reason = (
        F.when(F.isnull("person_id"), "no_person")
        .when(F.isnull("is_reader"), "unknown_person")
        .when(~F.col("is_reader"), "not_reader")
    )
    with_roles = look_up(addresses, roles, "person_id")
    return with_roles.select(*addresses.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def check_author_role(authorship: DataFrame, people: DataFrame) -> DataFrame:
    """Return authorship links that reference a reader."""
    return flag_readers(authorship, people).filter("is_reader").drop("is_reader")


def check_post_shared(authorship: DataFrame, posts: DataFrame) -> DataFrame:
    """Return links to unshared or unknown posts, even single-author ones, with a ``reason`` column."""
    shared_flags = posts.select(
        "post_id", F.col("is_shared").eqNullSafe(True).alias("is_shared")
    )
    reason = F.when(F.isnull("is_shared"), "unknown_post").when(
        ~F.col("is_shared"), "not_shared"
    )
    flagged = flag_shared_posts(authorship, shared_flags)
    return flagged.select(*authorship.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def check_sole_author(authorship: DataFrame, posts: DataFrame) -> DataFrame:
    """Return unshared posts with multiple authors, which violate even a lenient sharing rule."""
    author_counts = authorship.groupBy("post_id").agg(
        F.count_distinct("person_id").alias("author_count"),
        F.min("person_id").alias("first_person_id"),
    )
    unshared = posts.filter("is_shared IS NOT TRUE")
    return author_counts.filter("author_count > 1").join(
        unshared, "post_id", "left_semi"
    )
