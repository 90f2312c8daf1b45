"""Time clock jobs."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.catalog import EMPLOYEES, SHIFTS
from dutybook.defaults import AS_OF, TRAIN_BEFORE
from dutybook.operators import numbering
from dutybook.operators.timeclock import estimates, shifts, timesheets
from dutybook.plans.loader import Loader
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables

_TABLES = ("roster", "shifts")


def timeclock_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load time clock data, backfill missing shifts, write reports and return employee totals.

    Writes ``employees``, ``shifts``, ``backfilled_shifts``, ``quarantine/*`` and ``reports/*``.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("timeclock_run", raw, _TABLES, out_dir, as_of=as_of)
    loader = Loader(out)
    loader.load((EMPLOYEES, raw.members("employee").select(*EMPLOYEES.columns)))
    loader.load((SHIFTS, raw["shifts"]))
    employees = loader.tables["employees"]

    backfill = partial(
        shifts.backfill_missing_shifts, employees, loader.tables["shifts"], as_of
    )
    backfilled_df = out.write("backfilled_shifts", backfill)
    out.write_all(
        {
            "reports/hours_ranking": partial(
                shifts.hours_worked_ranking, employees, backfilled_df
            ),
            "reports/open_shifts": partial(
                shifts.open_shifts, employees, backfilled_df
            ),
        }
    )
    return shifts.compute_employee_totals(employees, backfilled_df)


def backfill_missing_shifts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write a new ``shifts`` snapshot with missing shifts backfilled and open shifts closed.

    Each missing clock-in is backfilled with an eight-hour shift.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("backfill_missing_shifts", raw, _TABLES, out_dir, as_of=as_of)
    employees = raw.members("employee")
    backfill = partial(shifts.backfill_missing_shifts, employees, raw["shifts"], as_of)
    return out.write("shifts", backfill)


def close_open_shifts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write a new ``shifts`` snapshot with rostered employees' open shifts closed at ``as_of``."""
    raw = RawTables(spark, data_dir)
    out = open_run("close_open_shifts", raw, _TABLES, out_dir, as_of=as_of)
    snapshot = shifts.close_open_shifts(raw["shifts"], raw.members("employee"), as_of)
    return out.write("shifts", snapshot)


def number_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequential ``new_id`` in clock-in order, since shifts have no primary key."""
    sort_cols = map(
        F.asc_nulls_last, ("clock_in", "shift_id", "employee_id", "clock_out")
    )
    df = numbering.assign_ids(
        RawTables(spark, data_dir)["shifts"], list(sort_cols), "new_id"
    )
    return df.select("new_id", *SHIFTS.columns)


def hours_worked_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by total time worked."""
    raw = RawTables(spark, data_dir)
    return shifts.hours_worked_ranking(raw.members("employee"), raw["shifts"])


def open_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shifts without a clock-out, oldest first."""
    raw = RawTables(spark, data_dir)
    return shifts.open_shifts(raw.members("employee"), raw["shifts"])


def monthly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum time worked per employee and calendar month for payroll."""
    return timesheets.build_monthly_timesheet(RawTables(spark, data_dir)["shifts"])


def net_hours_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each employee's time is double-counted due to overlapping shifts."""
    return timesheets.compute_net_hours_worked(RawTables(spark, data_dir)["shifts"])


def staff_on_clock_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees clocked in at the start of each hour."""
    return timesheets.compute_hourly_headcount(RawTables(spark, data_dir)["shifts"])


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive working days on which an employee didn't clock in."""
    return timesheets.find_absence_periods(RawTables(spark, data_dir)["shifts"])


def shift_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of shift length per month."""
    return timesheets.shift_length_percentiles(RawTables(spark, data_dir)["shifts"])


def shift_length_estimate(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train a model and predict the length of shifts starting on or after ``train_before``."""
    return estimates.estimate_shift_lengths(
        RawTables(spark, data_dir)["shifts"], train_before
    )
