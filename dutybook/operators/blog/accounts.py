"""Credential checks, login analysis and account hygiene. No output contains a passcode or hash.

Emails and passcodes are compared exactly, and nulls never match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.functions.text import normalize_ascii
from dutybook.functions.wallclock import day_of, floor_to, micros_between, to_micros
from dutybook.operators.blog.reports import deduplicate_authorship
from dutybook.operators.grouping import find_duplicate_values
from dutybook.operators.skew import flag_matches, join_skewed, look_up

CREDENTIAL_COLUMNS = ["email", "passcode"]
PASSCODE_HASH_COLUMN = "passcode_md5"


def match_credentials(attempts: DataFrame, people: DataFrame) -> DataFrame:
    """Join each distinct login attempt to every person with a matching email and ``passcode_md5``."""
    hashed_attempts = attempts.select(
        "attempt_id", "email", F.md5("passcode").alias(PASSCODE_HASH_COLUMN)
    ).distinct()
    accounts = people.select(
        "person_id", "full_name", "kind", "email", PASSCODE_HASH_COLUMN
    )
    return join_skewed(
        hashed_attempts, accounts, ["email", PASSCODE_HASH_COLUMN]
    ).select("attempt_id", "person_id", "full_name", F.rtrim("kind").alias("kind"))


def find_failed_attempts(attempts: DataFrame, people: DataFrame) -> DataFrame:
    """Return attempts with a non-null email whose credentials match no account."""
    credentials = people.select(*CREDENTIAL_COLUMNS).distinct()
    return join_skewed(
        attempts.filter(F.isnotnull("email")),
        credentials,
        CREDENTIAL_COLUMNS,
        "left_anti",
    )


def count_daily_login_outcomes(attempts: DataFrame, people: DataFrame) -> DataFrame:
    """Count attempts and emails by day and outcome: ``ok``, ``wrong_passcode`` or ``unknown_email``."""
    dated_attempts = attempts.select(
        "attempt_id", day_of("attempted_at").alias("login_date"), *CREDENTIAL_COLUMNS
    )
    flagged_attempts = flag_matches(
        dated_attempts.distinct(), people.select(*CREDENTIAL_COLUMNS).distinct(), "ok"
    )
    email_counts = flagged_attempts.groupBy("login_date", "email", "ok").count()
    flagged_counts = flag_matches(
        email_counts, people.select("email").distinct(), "known"
    )
    outcome = F.when(F.col("ok"), "ok").when(F.col("known"), "wrong_passcode")
    return flagged_counts.groupBy(
        "login_date", outcome.otherwise("unknown_email").alias("outcome")
    ).agg(F.sum("count").alias("attempts"), F.count("email").alias("emails"))


def find_attacked_emails(
    attempts: DataFrame, people: DataFrame, threshold: float = 0.001
) -> DataFrame:
    """Return emails whose fraction of all failed logins exceeds ``threshold``.

    The counts are exact. Deduplicating the feed already requires a shuffle, so a partial count per
    email costs little more than an approximate sketch and avoids a single-task global merge.
    """
    failed_attempts = find_failed_attempts(
        attempts.select("attempt_id", *CREDENTIAL_COLUMNS), people
    )
    counts = failed_attempts.groupBy("email").agg(
        F.count_distinct("attempt_id").alias("failures_est")
    )
    with_total = counts.withColumn(
        "total_failures", counts.agg(F.sum("failures_est")).scalar()
    )
    return with_total.filter(
        F.col("failures_est") > threshold * F.col("total_failures")
    )


def summarize_logins(attempts: DataFrame, people: DataFrame) -> DataFrame:
    """Return successes, failures and last success time for each person whose email has attempts.

    ``attempts`` must be deduplicated. It is aggregated before the join, so an email with many
    attempts and many accounts costs O(attempts + accounts) rather than O(attempts * accounts).
    """
    credential_stats = attempts.groupBy(*CREDENTIAL_COLUMNS).agg(
        F.count("*").alias("successes"), F.max("attempted_at").alias("last_success_at")
    )
    email_counts = attempts.groupBy("email").agg(F.count("*").alias("attempts"))
    matched_accounts = join_skewed(
        people.select("person_id", *CREDENTIAL_COLUMNS), email_counts, "email"
    )
    login_stats = look_up(
        matched_accounts, credential_stats, CREDENTIAL_COLUMNS
    ).fillna(0, ["successes"])
    failures = (F.col("attempts") - F.col("successes")).alias("failures")
    return login_stats.select("person_id", "successes", failures, "last_success_at")


def aggregate_failure_spans(failures: DataFrame, gap_us: int) -> DataFrame:
    """Aggregate failures by email and time bucket of width ``gap_us``.

    Failures in one bucket always belong to the same burst. The number of output rows per email is
    bounded by the time range, regardless of attack volume.
    """
    time_bucket = floor_to(to_micros(F.col("attempted_at")), gap_us).alias("stretch")
    spans = failures.groupBy("email", time_bucket).agg(
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
        F.count("*").alias("failures"),
    )
    return spans.drop("stretch")


def sessionize_spans(spans: DataFrame, gap_us: int) -> DataFrame:
    """Sessionize spans less than ``gap_us`` apart, adding the session start as ``burst_at``."""
    email_window = Window.partitionBy("email").orderBy("first_at")
    previous_end = F.max("last_at").over(
        email_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(previous_end, F.col("first_at")) < gap_us
    with_starts = spans.withColumn(
        "burst_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
    )
    return with_starts.withColumn("burst_at", F.max("burst_at").over(email_window))


def find_reused_passcodes(people: DataFrame) -> DataFrame:
    """Return people who share a passcode, with each group's lowest id and size."""
    duplicates = find_duplicate_values(
        people.select("person_id", "passcode"), ["passcode"], "person_id"
    )
    return duplicates.select(
        "person_id", F.col("first_row_id").alias("first_person_id"), "holders"
    )


def find_duplicate_accounts(people: DataFrame) -> DataFrame:
    """Map each duplicate account to its survivor, the lowest id with the same email.

    Emails are compared ignoring case and leading or trailing spaces.
    """
    normalized = people.select(
        "person_id", normalize_ascii("email").alias("email_key")
    ).filter("email_key <> ''")
    duplicates = find_duplicate_values(normalized, ["email_key"], "person_id").filter(
        "person_id <> first_row_id"
    )
    return duplicates.select(
        "person_id", F.col("first_row_id").alias("survivor_id"), "email_key"
    )


def summarize_duplicate_accounts(
    people: DataFrame, addresses: DataFrame, authorship: DataFrame
) -> DataFrame:
    """Add address and post counts to the result of ``find_duplicate_accounts``."""
    accounts = find_duplicate_accounts(people)
    for count_col, child_df in (
        ("address_count", addresses),
        ("post_count", deduplicate_authorship(authorship)),
    ):
        counts = child_df.groupBy("person_id").agg(F.count("*").alias(count_col))
        accounts = accounts.join(counts, "person_id", "left").fillna(0, [count_col])
    return accounts
