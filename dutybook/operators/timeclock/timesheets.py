"""Reports on time worked, for payroll and staffing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.catalog import SHIFTS
from dutybook.functions import wallclock
from dutybook.functions.wallclock import DAY_US, HOUR_US
from dutybook.operators.running import preceding_max, add_window_measures
from dutybook.operators.timeclock.shifts import shift_length

# The relative rank error of a reported percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def _filter_worked_shifts(shifts: DataFrame) -> DataFrame:
    """Keep the shifts with a non-null employee id and a positive duration."""
    is_worked = F.isnotnull("employee_id") & (F.col("clock_out") > F.col("clock_in"))
    return shifts.filter(is_worked).select(*SHIFTS.columns)


def build_monthly_timesheet(shifts: DataFrame) -> DataFrame:
    """Sum time worked per employee and month. Shifts are deduplicated and split at month ends."""
    first_month = wallclock.month_start("clock_in")
    last_month = wallclock.month_start("clock_out")
    offsets = F.sequence(
        F.lit(0), wallclock.calendar_months_between(first_month, last_month)
    )
    shift_months = (
        _filter_worked_shifts(shifts)
        .distinct()
        .withColumn("offset", F.explode(offsets))
    )
    month = F.add_months(first_month, "offset")
    start = F.greatest(
        wallclock.to_micros(F.col("clock_in")), F.unix_date(month) * DAY_US
    )
    month_end = F.unix_date(F.add_months(month, 1)) * DAY_US
    end = F.least(wallclock.to_micros(F.col("clock_out")), month_end)
    segments = shift_months.select(
        "employee_id", month.alias("month_start"), (end - start).alias("piece")
    )
    return (
        segments.filter("piece > 0")
        .groupBy("employee_id", "month_start")
        .agg(F.count("*").alias("shift_count"), F.sum("piece").alias("worked_us"))
    )


def _add_non_overlapping_time(shifts: DataFrame) -> DataFrame:
    """Convert shifts to microsecond intervals and find the part that no earlier shift overlaps.

    ``start`` to ``end`` is the shift, and ``covered_to`` is the latest end among the employee's
    earlier shifts. The remaining intervals, ``fresh_from`` to ``end``, are disjoint per employee.
    """
    intervals = _filter_worked_shifts(shifts).select(
        "employee_id",
        wallclock.to_micros(F.col("clock_in")).alias("start"),
        wallclock.to_micros(F.col("clock_out")).alias("end"),
    )
    windowed_df = add_window_measures(
        intervals, ["employee_id"], ["start"], covered_to=preceding_max(F.col("end"))
    )
    return windowed_df.withColumn(
        "fresh_from", F.least(F.greatest("start", "covered_to"), "end")
    )


def compute_net_hours_worked(shifts: DataFrame) -> DataFrame:
    """Compute each employee's gross time, time net of overlaps, and number of merged intervals."""
    starts_new_interval = F.coalesce(F.col("start") > F.col("covered_to"), F.lit(True))
    return (
        _add_non_overlapping_time(shifts)
        .groupBy("employee_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("gross_us"),
            F.sum(F.col("end") - F.col("fresh_from")).alias("net_us"),
            F.count_if(starts_new_interval).alias("stretches"),
        )
    )


def compute_hourly_headcount(shifts: DataFrame) -> DataFrame:
    """Count the distinct employees clocked in at the start of each hour.

    Overlaps are removed first, so a plain sum replaces a distinct count. Shifts that span the same
    hours are pre-aggregated before the explode.
    """
    hour_ranges = _add_non_overlapping_time(shifts).select(
        wallclock.ceil_to(F.col("fresh_from"), HOUR_US).alias("first_hour"),
        wallclock.floor_to(F.col("end") - 1, HOUR_US).alias("last_hour"),
    )
    range_counts = (
        hour_ranges.filter("first_hour <= last_hour")
        .groupBy("first_hour", "last_hour")
        .count()
    )
    hours = F.explode(F.sequence("first_hour", "last_hour", F.lit(HOUR_US)))
    headcounts = (
        range_counts.withColumn("hour", hours)
        .groupBy("hour")
        .agg(F.sum("count").alias("on_clock"))
    )
    return headcounts.select(
        wallclock.from_micros(F.col("hour")).alias("hour_at"), "on_clock"
    )


def find_absence_periods(shifts: DataFrame) -> DataFrame:
    """Find gaps between an employee's worked days that include a weekday (Monday to Friday)."""
    worked_days = shifts.select(
        "employee_id", wallclock.day_of("clock_in").alias("day")
    )
    # Deduplicating limits each window partition to one row per day, regardless of the shift count.
    next_day = F.lead("day").over(Window.partitionBy("employee_id").orderBy("day"))
    gaps = (
        worked_days.dropna()
        .distinct()
        .select(
            "employee_id",
            F.date_add("day", 1).alias("first_day"),
            F.date_sub(next_day, 1).alias("last_day"),
        )
    )
    weekdays = wallclock.weekdays_between(F.col("first_day"), F.col("last_day"))
    return gaps.withColumn("weekdays", weekdays).filter("weekdays > 0")


def compute_weekly_hours(shifts: DataFrame) -> DataFrame:
    """Aggregate closed shifts, open shifts and time worked per employee and clock-in week.

    Supports both batch and streaming DataFrames.
    """
    return (
        shifts.dropna(subset=["employee_id", "clock_in"])
        .groupBy("employee_id", wallclock.week_start("clock_in").alias("week_start"))
        .agg(
            F.count("clock_out").alias("closed_shifts"),
            F.count_if(F.isnull("clock_out")).alias("open_shifts"),
            F.coalesce(F.sum(shift_length()), F.lit(0)).alias("worked_us"),
        )
    )


def shift_length_percentiles(shifts: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p99 shift length per month using a mergeable sketch."""
    approx_percentiles = F.percentile_approx(
        shift_length(), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
    )
    monthly_stats = (
        shifts.dropna(subset=["clock_in", "clock_out"])
        .groupBy(wallclock.month_start("clock_in").alias("month_start"))
        .agg(F.count("*").alias("shift_count"), approx_percentiles.alias("lengths"))
    )
    names = ["p50_us", "p90_us", "p99_us"]
    percentile_cols = [
        F.col("lengths")[index].alias(name) for index, name in enumerate(names)
    ]
    return monthly_stats.select("month_start", "shift_count", *percentile_cols)
