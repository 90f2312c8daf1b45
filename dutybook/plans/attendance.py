"""Jobs that compute worker attendance metrics and enforce the attendance threshold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dutybook.defaults import ATTENDANCE_THRESHOLD, TODAY, TRAIN_BEFORE, YEAR
from dutybook.functions.attendance import is_below_threshold
from dutybook.operators import mutation
from dutybook.operators.agency import attendance, predictions
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables, filter_members_by_kind


def attendance_rate(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute each worker's percentage of completed visits in a calendar year."""
    raw = RawTables(spark, data_dir)
    workers = raw.members("worker").select("worker_id")
    return attendance.attendance_rate(workers, raw["visits"], year)


def attendance_breaches(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Find the first recorded visit that dropped each worker's rate below the threshold."""
    return attendance.attendance_breaches(
        RawTables(spark, data_dir)["visits"], year, threshold
    )


def refused_misses(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Find no-shows that would go unrecorded if writes breaching the threshold were rejected."""
    return attendance.find_rejected_no_shows(
        RawTables(spark, data_dir)["visits"], year, threshold
    )


def attendance_threshold_sweep(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count the workers that would be removed at different thresholds and minimum visit counts."""
    return attendance.threshold_sweep(RawTables(spark, data_dir)["visits"], year)


def rolling_attendance(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 90
) -> DataFrame:
    """Compute each worker's attendance over a rolling window of ``days`` days."""
    return attendance.rolling_attendance(
        RawTables(spark, data_dir)["visits"], today, days
    )


def no_show_streaks(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find streaks of three or more consecutive no-shows by the same worker."""
    return attendance.no_show_streaks(RawTables(spark, data_dir)["visits"], today)


def no_show_risk(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on historical visits and predict the no-show probability of each later visit."""
    return predictions.no_show_risk(RawTables(spark, data_dir)["visits"], train_before)


def trigger_replay(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Replay the change feed to find the first change that would trigger each worker's removal."""
    raw = RawTables(spark, data_dir)
    return attendance.replay_trigger(
        raw["visits"], raw["visit_changes"], year, threshold
    )


def purge_low_attendance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Remove workers who are affected by the change feed and end up below the threshold.

    Writes the updated ``roster``, and ``removed_workers`` with their rates. Returns the remaining
    workers. No visits are deleted.
    """
    raw = RawTables(spark, data_dir)
    input_tables = ["roster", "visits", "visit_changes"]
    out = open_run(
        "purge_low_attendance",
        raw,
        input_tables,
        out_dir,
        year=year,
        threshold=threshold,
    )
    to_purge = attendance.workers_to_purge(
        raw["visits"], raw["visit_changes"], year, threshold
    )
    worker_names = raw.members("worker").select("worker_id", "full_name")
    removed = out.write("removed_workers", worker_names.join(to_purge, "worker_id"))
    roster = out.write("roster", _exclude_workers(raw["roster"], removed))
    return filter_members_by_kind(roster, "worker").select(
        "worker_id", "full_name", "tax_id"
    )


def delete_unreliable_workers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Delete workers with low attendance or no visits in ``year``, unless a visit references them.

    Writes the updated ``roster`` and the per-worker ``outcomes``, and returns the outcomes.
    """
    raw = RawTables(spark, data_dir)
    input_tables = ["roster", "visits"]
    out = open_run(
        "delete_workers", raw, input_tables, out_dir, year=year, threshold=threshold
    )
    workers = raw.members("worker").select("worker_id")
    rates = attendance.attendance_rate(workers, raw["visits"], year)
    to_delete = rates.filter(is_below_threshold(threshold, min_visits=0)).select(
        "worker_id"
    )
    delete_results = mutation.delete_rows(workers, to_delete, children=[raw["visits"]])
    outcomes = out.write(
        "outcomes", delete_results.withColumnRenamed("child_rows", "visit_refs")
    )
    out.write(
        "roster",
        _exclude_workers(raw["roster"], outcomes.filter("outcome = 'deleted'")),
    )
    return outcomes


def _exclude_workers(roster: DataFrame, workers: DataFrame) -> DataFrame:
    return roster.join(
        workers.selectExpr("worker_id AS member_id"), "member_id", "left_anti"
    )
