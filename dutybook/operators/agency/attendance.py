"""Attendance: the completion rate of a worker's visits. Future bookings count as not completed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.defaults import ATTENDANCE_THRESHOLD
from dutybook.functions.attendance import is_below_threshold, rate_pct, is_completed
from dutybook.functions.wallclock import in_year
from dutybook.operators.changes import (
    get_changed_rows,
    is_delete,
    merge_changes,
    build_version_history,
)
from dutybook.operators.running import preceding_max, add_window_measures, total
from dutybook.sources.scratch import stage

COUNT_COLUMNS = ["total_visits", "done_visits"]
# The visit columns that affect attendance.
FACT_COLUMNS = ["worker_id", "visit_date", "done"]


def count_visits(
    visits: DataFrame,
    *group_cols: Column | str,
    only: Column | None = None,
    overall: Sequence[Column] = (),
) -> DataFrame:
    """Count ``total_visits`` and ``done_visits`` by non-null ``worker_id`` and ``group_cols``.

    ``only`` restricts the counts to matching visits. It does not affect the ``overall`` aggregates.
    """
    count_filter = F.lit(True) if only is None else only
    counts = [
        F.count_if(count_filter).alias("total_visits"),
        F.count_if(count_filter & is_completed()).alias("done_visits"),
    ]
    assigned_visits = visits.filter(F.isnotnull("worker_id"))
    return assigned_visits.groupBy("worker_id", *group_cols).agg(*counts, *overall)


def count_visits_in_year(visits: DataFrame, year: int, *overall: Column) -> DataFrame:
    """Return the visit counts of every worker who has a visit in ``year``.

    ``overall`` adds aggregates over visits of any date, computed in the same scan. When given,
    workers whose visits all fall outside ``year`` also get a row.
    """
    is_in_year = in_year("visit_date", year)
    if overall:
        return count_visits(visits, only=is_in_year, overall=overall)
    return count_visits(visits.filter(is_in_year))


def attendance_rate(
    workers: DataFrame, visits: DataFrame, year: int, *overall: Column
) -> DataFrame:
    """Append each worker's counts and ``rate_pct`` for ``year``; all are 0 without visits.

    The ``overall`` aggregates (see ``count_visits_in_year``) are null for a worker with no visits.
    """
    worker_counts = workers.join(
        count_visits_in_year(visits, year, *overall), "worker_id", "left"
    )
    return worker_counts.fillna(0, COUNT_COLUMNS).withColumn("rate_pct", rate_pct())


def running_attendance(
    visits: DataFrame, year: int, other_years: bool = False
) -> DataFrame:
    """Return each worker's running counts for ``year`` after each visit, in ``visit_id`` order.

    Visits outside ``year`` are never counted, and are omitted unless ``other_years`` is set.
    """
    is_in_year = F.coalesce(in_year("visit_date", year), F.lit(False))
    assigned_visits = visits.select("visit_id", *FACT_COLUMNS).filter(
        F.isnotnull("worker_id")
    )
    return add_window_measures(
        (
            assigned_visits
            if other_years
            else assigned_visits.filter(in_year("visit_date", year))
        ),
        ["worker_id"],
        ["visit_id"],
        total_visits=total(is_in_year.cast("int")),
        done_visits=total((is_in_year & is_completed()).cast("int")),
    )


def attendance_breaches(
    visits: DataFrame,
    year: int,
    threshold: int = ATTENDANCE_THRESHOLD,
    min_visits: int = 1,
) -> DataFrame:
    """Return each worker's first written visit that left the year's rate below ``threshold``.

    With ``min_visits=0``, a visit in another year also flags a worker who has none in ``year``.
    """
    running_counts = running_attendance(visits, year, other_years=min_visits == 0)
    breaches = running_counts.filter(is_below_threshold(threshold, min_visits))
    return _first_per_worker(breaches, "visit_id", "visit_date", *COUNT_COLUMNS)


def find_rejected_no_shows(
    visits: DataFrame, year: int, threshold: int = ATTENDANCE_THRESHOLD
) -> DataFrame:
    """Return the visits lost if the rule rejects a breaching write instead of deleting the worker.

    This models a database where a foreign key blocks the delete. Counts cover only the visits
    accepted so far. Each rejection changes later rates, but no replay is needed: completed visits
    set a no-show allowance, and a no-show is rejected exactly when the excess hits a new maximum.
    """
    allowed_no_shows = F.expr(f"done_visits * {100 - threshold:d} div {threshold:d}")
    no_shows = running_attendance(visits, year).filter(~is_completed())
    excess = F.col("total_visits") - F.col("done_visits") - allowed_no_shows
    excess_no_shows = stage(no_shows.filter(excess > 0))
    with_prior_max = add_window_measures(
        excess_no_shows, ["worker_id"], ["visit_id"], record=preceding_max(excess)
    )
    accepted_count = (F.col("done_visits") + allowed_no_shows).alias("total_visits")
    rejected = with_prior_max.filter(excess > F.coalesce("record", F.lit(0)))
    return rejected.select(
        "worker_id", "visit_id", "visit_date", accepted_count, "done_visits"
    )


def threshold_sweep(
    visits: DataFrame,
    year: int,
    thresholds: Sequence[int] = range(50, 100, 5),
    min_visit_counts: Sequence[int] = (1, 5, 10, 20),
) -> DataFrame:
    """Count the workers each threshold and visit minimum would remove, at year end or at any visit.

    A single pass computes each worker's lowest rate per minimum, which covers all thresholds.
    """
    truncated_pct = F.expr("100 * done_visits div total_visits")
    min_rate_aggs = [
        F.min(F.when(F.col("total_visits") >= min_visits, truncated_pct)).alias(
            f"lowest_{min_visits}"
        )
        for min_visits in min_visit_counts
    ]
    year_end_aggs = [
        F.max_by(truncated_pct, "total_visits").alias("final"),
        F.count("*").alias("visits"),
    ]
    worker_rates = (
        running_attendance(visits, year)
        .groupBy("worker_id")
        .agg(*year_end_aggs, *min_rate_aggs)
    )
    scenario_exprs = [
        f"struct({threshold:d} AS threshold, {min_visits:d} AS min_visits,"
        f" count_if(visits >= {min_visits} AND final < {threshold}) AS final_failures,"
        f" count_if(lowest_{min_visits} < {threshold}) AS running_failures)"
        for threshold in thresholds
        for min_visits in min_visit_counts
    ]
    return worker_rates.agg(
        F.array(*map(F.expr, scenario_exprs)).alias("lines")
    ).select(F.inline("lines"))


def rolling_attendance(visits: DataFrame, today: date, days: int = 90) -> DataFrame:
    """Return each worker's rate over the trailing ``days`` for each visit date up to ``today``."""
    daily_counts = count_visits(
        visits.filter(F.col("visit_date") <= today), "visit_date"
    )
    # Pre-aggregating to one row per day bounds the size of each worker's window partition.
    worker_window = Window.partitionBy("worker_id").orderBy(F.unix_date("visit_date"))
    trailing_window = worker_window.rangeBetween(1 - days, 0)
    rolling_sums = {name: F.sum(name).over(trailing_window) for name in COUNT_COLUMNS}
    return daily_counts.withColumns(rolling_sums).withColumn("rate_pct", rate_pct())


def no_show_streaks(visits: DataFrame, today: date, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive no-shows up to ``today``; only a completed visit ends one."""
    past_visits = visits.select("visit_id", *FACT_COLUMNS).filter(
        F.isnotnull("worker_id") & (F.col("visit_date") <= today)
    )
    order_cols = ["visit_date", "visit_id"]
    # Gaps and islands: no-shows in one streak share the same running count of completed visits.
    running_counts = add_window_measures(
        past_visits,
        ["worker_id"],
        order_cols,
        done_so_far=total(is_completed().cast("int")),
    )
    streaks = (
        running_counts.filter(~is_completed())
        .groupBy("worker_id", "done_so_far")
        .agg(
            F.min_by("visit_id", F.struct(*order_cols)).alias("first_visit_id"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            F.count("*").alias("missed_visits"),
        )
    )
    return streaks.filter(F.col("missed_visits") >= min_length).drop("done_so_far")


def workers_to_purge(
    visits: DataFrame,
    changes: DataFrame,
    year: int,
    threshold: int = ATTENDANCE_THRESHOLD,
    min_visits: int = 1,
) -> DataFrame:
    """Return workers in an insert or update who are below ``threshold`` after all ``changes``."""
    affected_workers = (
        changes.filter(~is_delete()).select("worker_id").dropna().distinct()
    )
    rates = attendance_rate(
        affected_workers, merge_changes(visits, changes, "visit_id", FACT_COLUMNS), year
    )
    return rates.filter(is_below_threshold(threshold, min_visits))


def replay_trigger(
    visits: DataFrame,
    changes: DataFrame,
    year: int,
    threshold: int = ATTENDANCE_THRESHOLD,
    min_visits: int = 1,
) -> DataFrame:
    """Return the first insert or update referencing each worker that left them below ``threshold``.

    Writes are not replayed sequentially. Each visit version increments its worker's counts at the
    change that created it and decrements them at the change that ended it, so a running sum gives
    the counts at every change. The baseline is the stored visits' counts, with a null change id.
    """
    is_in_year = F.coalesce(in_year("visit_date", year), F.lit(False))

    def build_delta(change_id_col: str, sign: int) -> Column:
        return F.struct(
            F.col(change_id_col).alias("change_id"),
            F.lit(sign > 0).alias("written"),
            (sign * is_in_year.cast("int")).alias("total_visits"),
            (sign * (is_in_year & is_completed()).cast("int")).alias("done_visits"),
        )

    stored_visits = visits.filter(in_year("visit_date", year)).select(
        "visit_id", *FACT_COLUMNS
    )
    changed_visits = stage(get_changed_rows(stored_visits, changes, "visit_id"))
    versions = build_version_history(changed_visits, changes, "visit_id", FACT_COLUMNS)
    deltas = F.inline(
        F.array(build_delta("from_change_id", 1), build_delta("to_change_id", -1))
    )
    net_deltas = (
        versions.select("worker_id", deltas)
        .dropna(subset=["worker_id", "change_id"])
        .groupBy("worker_id", "change_id")
        .agg(
            F.bool_or("written").alias("written"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        )
    )
    running_counts = add_window_measures(
        stage(
            net_deltas.unionByName(
                count_visits_in_year(visits, year), allowMissingColumns=True
            )
        ),
        ["worker_id"],
        [F.asc_nulls_first("change_id")],
        **{name: total(F.col(name)) for name in COUNT_COLUMNS},
    )
    breaches = running_counts.filter(
        F.col("written") & is_below_threshold(threshold, min_visits)
    )
    return _first_per_worker(breaches, "change_id", *COUNT_COLUMNS)


def _first_per_worker(df: DataFrame, order_by: str, *value_cols: str) -> DataFrame:
    first_values = [F.min_by(name, order_by).alias(name) for name in value_cols]
    return df.groupBy("worker_id").agg(F.min(order_by).alias(order_by), *first_values)
