"""Jobs that load, update and report on the blog's tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.catalog import ADDRESSES, AUTHORSHIP, PEOPLE, POSTS
from dutybook.defaults import AS_OF
from dutybook.operators import loading, mutation
from dutybook.operators.blog import accounts, merging, network, reports, roles
from dutybook.operators.skew import join_skewed
from dutybook.plans.loader import Loader
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables
from dutybook.sources.sinks import OutputFolder

_TABLES = ("people", "posts", "addresses", "authorship")


def _load(raw: RawTables, out: OutputFolder, as_of: datetime) -> Loader:
    loader = Loader(out)
    posts = loading.apply_defaults(raw["posts"], POSTS, as_of)
    loader.load((PEOPLE, raw["people"]), (POSTS, posts))
    loader.load((ADDRESSES, raw["addresses"]), (AUTHORSHIP, raw["authorship"]))
    return loader


def _with_passcode_hash(people: DataFrame) -> DataFrame:
    return mutation.add_hash_column(people, "passcode", accounts.PASSCODE_HASH_COLUMN)


def blog_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Validate and load the blog's four tables, and return whether each row was accepted.

    Writes ``people``, ``posts``, ``addresses``, ``authorship`` and ``quarantine/*``.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("blog_load", raw, _TABLES, out_dir, as_of=as_of)
    loader = _load(raw, out, as_of)
    null_post_id = F.lit(None).cast("bigint").alias("post_id")
    outcomes = [
        loader.outcomes(spec, spec.name, null_post_id)
        for spec in (PEOPLE, POSTS, ADDRESSES)
    ]
    outcomes.append(loader.outcomes(AUTHORSHIP, AUTHORSHIP.name, F.col("post_id")))
    return reduce(DataFrame.union, outcomes)


def blog_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the blog's tables, add passcode hashes, and return the union of its four reports.

    Writes the ``blog_load`` outputs, ``people_with_digest`` and ``reports/*``.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("blog_run", raw, [*_TABLES, "login_attempts"], out_dir, as_of=as_of)
    tables = _load(raw, out, as_of).tables
    posts = tables["posts"]
    authorship = tables["authorship"]
    people = _with_passcode_hash(tables["people"])

    _, directory, counts, post_authors, logins = out.write_all(
        {
            "people_with_digest": people,
            "reports/directory": partial(
                reports.people_directory, people, tables["addresses"]
            ),
            "reports/author_counts": partial(reports.author_counts, posts, authorship),
            "reports/author_lists": partial(
                reports.author_lists, posts, authorship, people
            ),
            "reports/logins": accounts.match_credentials(raw["login_attempts"], people),
        }
    )
    report_rows = [
        directory.selectExpr("'directory'", "person_id", "details", "NULL"),
        counts.selectExpr("'author_counts'", "post_id", "published_on", "author_count"),
        post_authors.selectExpr("'author_lists'", "post_id", "authors", "NULL"),
        logins.selectExpr("'logins'", "attempt_id", "full_name", "NULL"),
    ]
    return reduce(DataFrame.union, report_rows).toDF(
        "report", "row_id", "line_text", "author_count"
    )


def append_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each multi-row address insert atomically and return the outcome of each statement.

    Writes ``addresses``, and ``statements``, which records the rule each rejected insert violated.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("append_addresses", raw, ["addresses", "people"], out_dir)
    validation = loading.validate_table(
        raw["addresses"], ADDRESSES, {"people": raw["people"]}
    )
    statements = out.write(
        "statements", loading.validate_statements(validation, "batch_id")
    )
    accepted = join_skewed(
        raw["addresses"], statements.filter("bad_rows = 0"), "batch_id", "left_semi"
    )
    out.write("addresses", loading.cast_to_schema(accepted, ADDRESSES))
    return statements.drop(loading.VIOLATED_RULE, loading.VIOLATED_COLUMN)


def fill_post_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply defaults to the columns omitted from each post insert, preserving explicit nulls."""
    posts = loading.apply_defaults(RawTables(spark, data_dir)["posts"], POSTS, as_of)
    return posts.select("post_id", "published_at", "title", "is_shared")


def add_passcode_digest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``people`` with an added ``passcode_md5`` column and return it without ``passcode``."""
    raw = RawTables(spark, data_dir)
    out = open_run("add_passcode_digest", raw, ["people"], out_dir)
    return out.write("people", _with_passcode_hash(raw["people"])).drop("passcode")


def flag_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each address belongs to a reader."""
    raw = RawTables(spark, data_dir)
    return roles.flag_readers(
        raw["addresses"].select("address_id", "person_id"), raw["people"]
    )


def flag_shared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each authorship row references a post that allows multiple authors."""
    raw = RawTables(spark, data_dir)
    return roles.flag_shared_posts(raw["authorship"], raw["posts"])


def check_sole_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are not shared but have multiple authors."""
    raw = RawTables(spark, data_dir)
    return roles.check_sole_author(raw["authorship"], raw["posts"])


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all people, with each reader's addresses concatenated into one string."""
    raw = RawTables(spark, data_dir)
    return reports.people_directory(raw["people"], raw["addresses"])


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors of each post, newest post first."""
    raw = RawTables(spark, data_dir)
    return reports.author_counts(raw["posts"], raw["authorship"])


def author_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the authors of each post, ordered by title."""
    raw = RawTables(spark, data_dir)
    return reports.author_lists(raw["posts"], raw["authorship"], raw["people"])


def top_authors_per_year(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each year's top authors by post count."""
    raw = RawTables(spark, data_dir)
    return reports.rank_top_authors_per_year(
        raw["posts"], raw["authorship"], raw["people"], places
    )


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coauthor pairs with how often and how recently they collaborated."""
    raw = RawTables(spark, data_dir)
    return network.find_coauthor_pairs(raw["authorship"], raw["posts"])


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the coauthor graph."""
    return network.find_coauthor_groups(RawTables(spark, data_dir)["authorship"])


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the coauthor graph."""
    return network.compute_author_pagerank(RawTables(spark, data_dir)["authorship"])


def match_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each login attempt to an account by its credentials."""
    raw = RawTables(spark, data_dir)
    return accounts.match_credentials(
        raw["login_attempts"], _with_passcode_hash(raw["people"])
    )


def login_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed logins per day, by cause."""
    raw = RawTables(spark, data_dir)
    return accounts.count_daily_login_outcomes(raw["login_attempts"], raw["people"])


def attacked_emails(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the email addresses with the most failed logins."""
    raw = RawTables(spark, data_dir)
    return accounts.find_attacked_emails(raw["login_attempts"], raw["people"], share)


def reused_passcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share a passcode so that a reset can be enforced."""
    return accounts.find_reused_passcodes(RawTables(spark, data_dir)["people"])


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with near-duplicate emails and summarize the rows a merge would reassign."""
    raw = RawTables(spark, data_dir)
    return accounts.summarize_duplicate_accounts(
        raw["people"], raw["addresses"], raw["authorship"]
    )


def blog_account_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate accounts into their surviving records and return the outcome of each row.

    Writes ``survivors`` and the updated ``people``, ``addresses`` and ``authorship``. Rows that
    cannot be reassigned to the surviving account go to ``quarantine/*``.
    """
    raw = RawTables(spark, data_dir)
    merge_funcs = {
        "people": merging.merge_people,
        "addresses": merging.move_addresses,
        "authorship": merging.move_links,
    }
    out = open_run("blog_account_merge", raw, list(merge_funcs), out_dir)
    survivors = out.write("survivors", merging.find_survivors(raw["people"]))
    tables, outcomes = {}, []
    for table, merge_func in merge_funcs.items():
        merge_results = merge_func(raw[table], survivors)
        tables[table] = merging.build_next_snapshot(merge_results)
        if table != "people":
            tables[f"quarantine/{table}"] = merge_results.filter("outcome = 'refused'")
        post_id = (
            F.col("post_id") if table == "authorship" else F.lit(None).cast("bigint")
        )
        id_col = merge_results.columns[0]
        outcomes.append(
            merge_results.select(
                F.lit(table), id_col, post_id, "outcome", "new_person_id"
            )
        )
    out.write_all(tables)
    columns = ("source_table", "row_id", "post_id", "outcome", "new_person_id")
    return reduce(DataFrame.union, outcomes).toDF(*columns)
