"""Jobs that schedule the agency's visits and assign workers to them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.defaults import ATTENDANCE_THRESHOLD, FORECAST_FROM, TODAY, TRAIN_BEFORE
from dutybook.operators.agency import predictions, recommendations, scheduling, staffing
from dutybook.operators.numbering import get_next_id
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables
from dutybook.sources.sinks import STORED_PART, get_part_name


def schedule_until(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand requests with an end date into visits and write ``refused_requests``."""
    requests = _report_invalid_requests(spark, data_dir, out_dir, "until")
    return scheduling.schedule_until(requests)


def schedule_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand requests with a visit count into visits and write ``refused_requests``."""
    requests = _report_invalid_requests(spark, data_dir, out_dir, "count")
    return scheduling.schedule_count(requests)


def _report_invalid_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None, plan_kind: str
) -> DataFrame:
    """Return all requests of ``plan_kind``, after writing out those with an invalid recurrence."""
    raw = RawTables(spark, data_dir)
    requests = raw["schedule_requests"].filter(F.col("plan_kind") == plan_kind)
    out = open_run(f"schedule_{plan_kind}", raw, ["schedule_requests"], out_dir)
    out.write("refused_requests", scheduling.check_period(requests))
    return requests


def book_recurring_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copy_stored: bool | None = None,
    first_visit_id: int | None = None,
) -> DataFrame:
    """Book all valid requests using the next available visit IDs and return the new visits.

    Writes ``requests`` with validation results, ``quarantine`` and, atomically, the booked part of
    ``visits``. By default, existing visits are copied to seed the table if the input is raw, but
    not if it is an upstream job's output. Set ``copy_stored`` to override this.
    """
    raw = RawTables(spark, data_dir)
    inputs = ["schedule_requests", "roster", "homes", "visits"]
    out = open_run(
        "book_recurring_visits", raw, inputs, out_dir, first_visit_id=first_visit_id
    )
    existing_df = raw["visits"]
    workers = raw.members("worker")
    validated_df = scheduling.validate_requests(
        raw["schedule_requests"], workers, raw["homes"]
    )
    requests = out.write("requests", validated_df)
    valid_df = requests.filter(F.isnull("refusal"))
    booked_df = scheduling.book_visits(
        valid_df, first_visit_id or get_next_id(existing_df, "visit_id")
    )

    outputs = {
        get_part_name("visits", "booked"): booked_df.to(existing_df.schema),
        "quarantine": requests.filter(F.isnotnull("refusal")),
    }
    if copy_stored or (copy_stored is None and not raw.base):
        outputs[get_part_name("visits", STORED_PART)] = existing_df
    out.write_all(outputs)
    return booked_df.drop("recorded_at")


def book_without_clashes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept requests in order unless they would double-book a worker on the same day.

    Writes ``decisions`` and ``booked_visits``, and returns the outcome of each request.
    """
    raw = RawTables(spark, data_dir)
    out = open_run(
        "book_without_clashes", raw, ["schedule_requests", "visits"], out_dir
    )
    decide = partial(
        scheduling.decide_without_clashes, raw["schedule_requests"], raw["visits"]
    )
    decisions = out.write("decisions", decide)
    dates = scheduling.expand_dates(decisions.filter("outcome = 'booked'"))
    out.write("booked_visits", scheduling.as_bookings(dates, "request_id", "visit_no"))
    return decisions.select("request_id", "date_count", "outcome")


def double_booked_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workers who are booked more than once on the same day."""
    return staffing.double_booked_workers(RawTables(spark, data_dir)["visits"])


def reassign_stranded_visits(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Reassign the future visits of workers with low attendance.

    Replacements must have good attendance, be available and have experience in the district.
    """
    raw = RawTables(spark, data_dir)
    workers = raw.members("worker")
    return staffing.reassign_stranded_visits(
        raw["visits"], workers, raw["homes"], today, threshold
    )


def worker_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Recommend five new workers for each home."""
    return recommendations.recommend_workers(
        RawTables(spark, data_dir)["visits"], train_before
    )


def visit_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FORECAST_FROM, weeks: int = 8
) -> DataFrame:
    """Forecast weekly visit counts per city."""
    raw = RawTables(spark, data_dir)
    return predictions.demand_forecast(raw["visits"], raw["homes"], first_week, weeks)
