"""Expansion of recurring visit requests into dated bookings.

A series starts one recurrence interval after the request date and runs either ``until`` a date or
for a ``count`` of visits. The feed may contain duplicate requests, which count only once.
"""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.catalog import MONEY
from dutybook.functions.recurrence import (
    FORTNIGHT_DAYS,
    MONTHLY,
    is_valid_recurrence,
    nth_date,
    count_steps_through,
)
from dutybook.functions.wallclock import day_of, month_start
from dutybook.operators.numbering import assign_ids
from dutybook.operators.skew import flag_matches, join_skewed
from dutybook.operators.spec import RuleViolation
from dutybook.operators.turns import allocate_slots_in_order

OnError = Literal["skip", "raise"]

# If two series ever share a date, they do so within this many months of the later start. By then a
# monthly date has reached its final month-end clamp and since fallen on every day of the fortnight.
SERIES_OVERLAP_MONTHS = 120


def check_period(requests: DataFrame) -> DataFrame:
    """Return requests with an unknown or null recurrence, even those that would book no visits."""
    return requests.filter(~is_valid_recurrence(F.col("recurrence"))).distinct()


def with_date_count(requests: DataFrame) -> DataFrame:
    """Append ``anchor`` (the request date) and ``date_count`` (the number of dates requested)."""
    recurrence = F.col("recurrence")
    kind = F.col("plan_kind")
    date_count = (
        F.when(~is_valid_recurrence(recurrence), 0)
        .when(kind == "count", F.greatest("visit_count", F.lit(0)))
        .when(
            kind == "until",
            count_steps_through(recurrence, F.col("anchor"), F.col("until_date")),
        )
        .otherwise(0)
    )
    with_anchor = requests.withColumn("anchor", day_of("requested_at"))
    return with_anchor.withColumn("date_count", date_count)


def expand_dates(requests: DataFrame) -> DataFrame:
    """Explode ``with_date_count`` output by date, appending ``visit_no`` and ``visit_date``."""
    numbers = F.when(F.col("date_count") > 0, F.sequence(F.lit(1), "date_count"))
    visit_date = nth_date(F.col("recurrence"), F.col("anchor"), F.col("visit_no"))
    return requests.withColumn("visit_no", F.explode(numbers)).withColumn(
        "visit_date", visit_date
    )


def as_bookings(dates: DataFrame, *leading_cols: Column | str) -> DataFrame:
    """Convert expanded dates to pending, unpaid visits, with ``leading_cols`` selected first."""
    unpaid = F.lit(Decimal(0)).cast(MONEY).alias("paid")
    return dates.select(
        *leading_cols,
        "worker_id",
        "home_id",
        "visit_date",
        F.lit(False).alias("done"),
        unpaid,
    )


def schedule(requests: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Expand ``requests`` into visits; skip or raise on invalid recurrences per ``on_error``."""
    if on_error == "raise" and (invalid := check_period(requests).first()):
        raise RuleViolation(
            f"request {invalid.request_id} has the recurrence {invalid.recurrence!r}"
        )
    dates = expand_dates(with_date_count(requests.distinct()))
    return as_bookings(dates, "request_id", "visit_no")


def schedule_until(requests: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Schedule only the requests that run through an ``until_date``."""
    return schedule(requests.filter(F.col("plan_kind") == "until"), on_error)


def schedule_count(requests: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Schedule only the requests that run for a fixed ``visit_count``."""
    return schedule(requests.filter(F.col("plan_kind") == "count"), on_error)


def validate_requests(
    requests: DataFrame, workers: DataFrame, homes: DataFrame
) -> DataFrame:
    """Deduplicate requests and append ``refusal``: the rejection reason, or null if valid."""
    with_worker = flag_matches(
        requests.distinct(), workers.select("worker_id"), "has_worker"
    )
    with_home = flag_matches(with_worker, homes.select("home_id"), "has_home")
    rejection_reason = (
        F.when(~is_valid_recurrence(F.col("recurrence")), "invalid_recurrence")
        .when(~F.col("has_worker"), "unknown_worker")
        .when(~F.col("has_home"), "unknown_home")
    )
    return with_home.select(*requests.columns, rejection_reason.alias("refusal"))


def book_visits(accepted_requests: DataFrame, first_visit_id: int) -> DataFrame:
    """Expand deduplicated requests into visits with consecutive ids, ordered by request and date.

    Each request reserves a block of ids, so only the requests are sorted and not their visits.
    """
    with_counts = with_date_count(accepted_requests).select(
        "request_id",
        "worker_id",
        "home_id",
        "recurrence",
        "requested_at",
        "anchor",
        "date_count",
    )
    blocks = assign_ids(
        with_counts, ["request_id"], "first_id", first_visit_id, block="date_count"
    )
    visit_id = (F.col("first_id") + F.col("visit_no") - 1).alias("visit_id")
    recorded_at = F.col("requested_at").alias("recorded_at")
    return as_bookings(expand_dates(blocks), visit_id, "request_id", recorded_at)


def monthly_load(requests: DataFrame) -> DataFrame:
    """Count requested visits and requests per worker and month; ``requests`` must be distinct."""
    dates = expand_dates(with_date_count(requests.filter(F.isnotnull("worker_id"))))
    is_first_in_month = (
        (F.col("visit_no") == 1)
        | (F.col("recurrence") == MONTHLY)
        | (F.day("visit_date") <= FORTNIGHT_DAYS)
    )
    return dates.groupBy(
        "worker_id", month_start("visit_date").alias("month_start")
    ).agg(
        F.count("*").alias("visit_count"),
        F.count_if(is_first_in_month).alias("request_count"),
    )


def decide_without_clashes(
    requests: DataFrame, visits: DataFrame, turn: Column | None = None
) -> DataFrame:
    """Accept requests in order, each in full or not at all, without double-booking a worker's day.

    Appends ``anchor``, ``date_count`` and ``outcome``: ``booked``, ``clash`` or ``empty``. Requests
    are ordered by ``request_id``, or by ``turn`` if given, which must be unique per request. Work
    is partitioned by worker and day, so no task processes all of one worker's requests.
    """
    with_counts = with_date_count(requests)
    with_counts = with_counts.withColumn(
        "turn", F.col("request_id") if turn is None else turn
    )
    slot_key = ["worker_id", "visit_date"]
    booked_days = visits.select(*slot_key).distinct()
    accepted = allocate_slots_in_order(
        _candidate_conflict_dates(_prune_dominated_requests(with_counts), booked_days),
        booked_days,
        slot_key,
    )
    flagged = flag_matches(with_counts.distinct(), accepted, "booked")
    date_count = F.when(F.isnull("worker_id"), 0).otherwise(F.col("date_count"))
    outcome = (
        F.when(date_count == 0, "empty")
        .when(F.col("booked"), "booked")
        .otherwise("clash")
    )
    decision_cols = {"date_count": date_count, "outcome": outcome}
    return flagged.withColumns(decision_cols).drop("turn", "booked")


def _prune_dominated_requests(requests: DataFrame) -> DataFrame:
    """Keep requests shorter than all earlier ones with the same worker, anchor and recurrence.

    Any other request covers all the dates of an earlier one, so it conflicts either with that
    request or with whatever caused its rejection.
    """
    series_key = ["worker_id", "recurrence", "anchor"]
    non_empty = requests.filter(F.isnotnull("worker_id") & (F.col("date_count") > 0))
    earliest = non_empty.groupBy(*series_key, "date_count").agg(
        F.min("turn").alias("turn")
    )
    shortest = F.min("date_count").over(Window.partitionBy(*series_key).orderBy("turn"))
    return (
        earliest.withColumn("shortest", shortest)
        .filter("date_count = shortest")
        .drop("shortest")
    )


def _candidate_conflict_dates(requests: DataFrame, booked_days: DataFrame) -> DataFrame:
    """Expand each request into the dates on which its first conflict, if any, must fall.

    The horizon is the later of the worker's last booked day and the date by which any of their
    series must have overlapped. Even a very long request is decided exactly from a bounded prefix.
    """
    overlap_ends = requests.select(
        "worker_id", F.add_months("anchor", SERIES_OVERLAP_MONTHS)
    )
    horizons = (
        booked_days.union(overlap_ends)
        .groupBy("worker_id")
        .agg(F.max("visit_date").alias("horizon"))
    )
    max_dates = count_steps_through(
        F.col("recurrence"), F.col("anchor"), F.col("horizon")
    )
    with_horizon = join_skewed(requests, horizons, "worker_id")
    dates = expand_dates(
        with_horizon.withColumn("date_count", F.least("date_count", max_dates))
    )
    return dates.select(
        "turn", "worker_id", "visit_date", F.col("date_count").alias("wanted")
    )
