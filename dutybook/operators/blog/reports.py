"""The blog's people directory and authorship reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.catalog import IS_AUTHOR, IS_READER
from dutybook.functions.text import join_fields
from dutybook.functions.wallclock import day_of, format_date
from dutybook.operators.blog.roles import get_reader_ids
from dutybook.operators.grouping import concat_ordered
from dutybook.operators.numbering import assign_ids
from dutybook.operators.skew import join_skewed

# Directory labels for readers with no address and for authors.
NO_ADDRESS_LABEL = "LEITOR - SEM ENDEREÇO CADASTRADO"
AUTHOR_LABEL = "AUTOR - NÃO PODE TER ENDEREÇO CADASTRADO"


def deduplicate_authorship(authorship: DataFrame) -> DataFrame:
    """Return distinct ``(person_id, post_id)`` pairs, dropping any that contain a null."""
    return authorship.select("person_id", "post_id").dropna().distinct()


def people_directory(people: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return all people with ``details``: a reader's concatenated addresses or a fallback label."""
    address = join_fields(", ", "district", "street", "house_no", "postcode")
    address_lines = addresses.select(
        "person_id", "address_id", address.alias("addresses")
    )
    reader_addresses = join_skewed(
        address_lines, get_reader_ids(people), "person_id", "left_semi"
    )
    address_lists = concat_ordered(
        reader_addresses, "person_id", "address_id", "addresses", "; ", addresses
    )
    details = F.when(
        F.expr(IS_READER), F.coalesce("addresses", F.lit(NO_ADDRESS_LABEL))
    ).when(F.expr(IS_AUTHOR), AUTHOR_LABEL)
    return people.join(address_lists, "person_id", "left").select(
        "person_id",
        "full_name",
        "email",
        F.rtrim("kind").alias("kind"),
        details.alias("details"),
    )


def author_counts(posts: DataFrame, authorship: DataFrame) -> DataFrame:
    """Return each post's formatted date and author count, ranked by date descending, nulls first."""
    counts = (
        deduplicate_authorship(authorship)
        .groupBy("post_id")
        .agg(F.count("*").alias("author_count"))
    )
    with_counts = posts.select("post_id", "title", "published_at").join(
        counts, "post_id", "left"
    )
    return assign_ids(
        with_counts, [F.desc_nulls_first("published_at"), "post_id"], "row_pos"
    ).select(
        "post_id",
        "title",
        format_date(day_of("published_at")).alias("published_on"),
        F.coalesce("author_count", F.lit(0)).alias("author_count"),
        "row_pos",
    )


def author_lists(
    posts: DataFrame,
    authorship: DataFrame,
    people: DataFrame,
    collation: str = "UNICODE",
) -> DataFrame:
    """Return each post with its author names (null if none), ranked by title using ``collation``."""
    names = people.select("person_id", F.col("full_name").alias("authors"))
    post_authors = join_skewed(deduplicate_authorship(authorship), names, "person_id")
    bylines = concat_ordered(
        post_authors, "post_id", "person_id", "authors", ", ", authorship
    )
    with_bylines = posts.select("post_id", "title").join(bylines, "post_id", "left")
    title_order = F.collate("title", collation).asc_nulls_last()
    return assign_ids(with_bylines, [title_order, "title", "post_id"], "row_pos")


def rank_top_authors_per_year(
    posts: DataFrame, authorship: DataFrame, people: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` authors by post count per publication year, breaking ties by lowest id."""
    post_years = posts.select(
        "post_id", F.year(day_of("published_at")).alias("post_year")
    ).dropna()
    with_year = join_skewed(deduplicate_authorship(authorship), post_years, "post_id")
    counts = with_year.groupBy("person_id", "post_year").agg(
        F.count("*").alias("post_count")
    )
    authors = counts.join(
        people.filter(IS_AUTHOR).select("person_id", "full_name"), "person_id"
    )
    # Each task keeps only its local top N before the shuffle, so no year becomes a bottleneck.
    rank_window = Window.partitionBy("post_year").orderBy(
        F.desc("post_count"), "person_id"
    )
    ranked = authors.withColumn("row_pos", F.row_number().over(rank_window))
    return ranked.filter(F.col("row_pos") <= top_n).select(
        "post_year", "row_pos", "person_id", "full_name", "post_count"
    )
