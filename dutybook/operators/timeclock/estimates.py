"""Shift length estimates, for closing open shifts more accurately than with a flat eight hours."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.functions.wallclock import DAY_US, MINUTE_US, day_of, moment
from dutybook.operators.skew import look_up
from dutybook.operators.timeclock.shifts import shift_length

MINUTES_PER_DAY = 24 * 60
# Fallback estimate when there is no training data.
DEFAULT_SHIFT_MINUTES = 8 * 60


def estimate_shift_lengths(shifts: DataFrame, train_before: date) -> DataFrame:
    """Estimate ``expected_hours`` for each employee and clock-in on or after ``train_before``.

    The estimate is the median length for that day of the week plus the employee's median residual,
    both computed from earlier shifts of up to 24 hours. Medians are robust to outliers from missed
    punches. Rounding to whole minutes bounds their state to one counter per minute of the day,
    regardless of how many shifts an employee has.
    """
    valid_shifts = shifts.dropna(subset=["employee_id", "clock_in"])
    is_before_cutoff = F.col("clock_in") < moment(
        datetime.combine(train_before, time.min)
    )
    weekday = F.weekday(day_of("clock_in"))
    training_df = valid_shifts.filter(
        is_before_cutoff & shift_length().between(1, DAY_US)
    )
    minutes = F.ceil(shift_length() / MINUTE_US)

    medians = dict(training_df.rollup(weekday).agg(F.median(minutes)).collect())
    overall_median = medians.get(None) or DEFAULT_SHIFT_MINUTES
    baseline = F.lit([int(medians.get(day, overall_median)) for day in range(7)])[
        weekday
    ]
    residuals = training_df.groupBy("employee_id").agg(
        F.median(minutes - baseline).alias("habit")
    )

    scoring_df = (
        valid_shifts.filter(~is_before_cutoff)
        .select("employee_id", "clock_in")
        .distinct()
    )
    expected_minutes = baseline + F.coalesce("habit", F.lit(0.0))
    hours = F.least(F.greatest(expected_minutes, F.lit(1)), F.lit(MINUTES_PER_DAY)) / 60
    return look_up(scoring_df, residuals, "employee_id").select(
        "employee_id", "clock_in", hours.alias("expected_hours")
    )
