"""Daily time clock operations: backfill missing shifts, rank hours worked and list open shifts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.catalog import SHIFTS
from dutybook.functions.wallclock import micros_between, moment
from dutybook.operators.mutation import update_rows
from dutybook.operators.numbering import assign_ids, get_next_id
from dutybook.operators.skew import join_skewed, repeat_rows


def shift_length() -> Column:
    """Return the shift length in wall-clock microseconds, or null if either punch is missing."""
    return micros_between(F.col("clock_in"), F.col("clock_out"))


def close_open_shifts(
    shifts: DataFrame, employees: DataFrame, as_of: datetime
) -> DataFrame:
    """Close all open shifts of the given employees at ``as_of`` and add an ``updated`` flag."""
    employee_ids = employees.select("employee_id")
    return update_rows(
        shifts, employee_ids, F.isnull("clock_out"), {"clock_out": moment(as_of)}
    )


def backfill_missing_shifts(
    employees: DataFrame, shifts: DataFrame, as_of: datetime, hours: int = 8
) -> DataFrame:
    """Return the next snapshot of ``shifts``, with backfilled rows flagged by ``is_new``.

    An employee gets a shift of ``hours`` ending at ``as_of`` for each record without a clock-in,
    or one if they have no records at all. All open shifts of those employees are closed.
    """
    missing_counts = shifts.groupBy("employee_id").agg(
        F.count_if(F.isnull("clock_in")).alias("owed")
    )
    backfill_counts = employees.select("employee_id").join(
        missing_counts, "employee_id", "left"
    )
    new_shift_keys = assign_ids(
        repeat_rows(backfill_counts, F.coalesce("owed", F.lit(1))).select(
            "employee_id"
        ),
        ["employee_id"],
        "shift_id",
        start=get_next_id(shifts, "shift_id"),
    )
    new_shifts = new_shift_keys.withColumns(
        {
            "clock_in": moment(as_of - timedelta(hours=hours)),
            "clock_out": moment(as_of),
            "is_new": F.lit(True),
        }
    )
    updated_shifts = close_open_shifts(shifts, new_shift_keys, as_of)
    return updated_shifts.select(
        *SHIFTS.columns, F.lit(False).alias("is_new")
    ).unionByName(new_shifts)


def hours_worked_ranking(employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Rank employees with a complete shift by total time worked, summing all rows as recorded."""
    complete_shifts = shifts.dropna(subset=["clock_in", "clock_out"])
    totals = complete_shifts.groupBy("employee_id").agg(
        F.sum(shift_length()).alias("worked_us")
    )
    joined_df = employees.select("employee_id", "full_name").join(totals, "employee_id")
    return assign_ids(joined_df, [F.desc("worked_us"), "employee_id"], "row_pos")


def open_shifts(employees: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the employees' shifts without a clock-out, ordered by clock-in with nulls last."""
    employee_names = employees.select("employee_id", "full_name")
    joined_df = join_skewed(
        shifts.filter(F.isnull("clock_out")), employee_names, "employee_id"
    )
    columns = ["shift_id", "employee_id", "full_name", "clock_in"]
    sort_cols = [F.asc_nulls_last("clock_in"), "shift_id", "employee_id"]
    return assign_ids(joined_df.select(*columns), sort_cols, "row_pos").select(
        "row_pos", *columns
    )


def compute_employee_totals(
    employees: DataFrame, backfilled_shifts: DataFrame
) -> DataFrame:
    """Return each employee's backfilled shift count, time worked (or null) and open shift count."""
    totals = backfilled_shifts.groupBy("employee_id").agg(
        F.count_if("is_new").alias("added_shifts"),
        F.sum(shift_length()).alias("worked_us"),
        F.count_if(F.isnull("clock_out")).alias("open_shifts"),
    )
    joined_df = employees.select("employee_id", "full_name").join(
        totals, "employee_id", "left"
    )
    return joined_df.fillna(0, ["added_shifts", "open_shifts"])
