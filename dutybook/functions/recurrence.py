"""Closed-form date expressions for recurring bookings that avoid per-row loops."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dutybook.functions.wallclock import calendar_months_between

# Recurrence codes allowed in a request, and the fortnightly interval in days.
FORTNIGHTLY = "quinzenal"
MONTHLY = "mensal"
FORTNIGHT_DAYS = 14


def is_valid_recurrence(recurrence: Column) -> Column:
    """Return whether the value is a supported recurrence. Null input returns false."""
    return F.coalesce(recurrence.isin(FORTNIGHTLY, MONTHLY), F.lit(False))


def add_months_iteratively(anchor: Column, steps: Column) -> Column:
    """Add ``steps`` months as if one at a time, so that end-of-month clamping carries forward.

    For example, 31 January 2024 is followed by 29 February, 29 March and so on. The day is clamped
    to the shortest month encountered. Only four steps can reduce it: the first two (covering a
    30-day month) and the first two Februaries (at least one of which has 28 days).
    """
    months_to_february = F.pmod(1 - F.month(anchor), F.lit(12)) + 1
    clamp_steps = (F.lit(1), F.lit(2), months_to_february, months_to_february + 12)
    day = F.least(
        *[F.day(F.add_months(anchor, F.least(steps, step))) for step in clamp_steps]
    )
    unclamped = F.add_months(anchor, steps)
    clamped = F.date_add(F.trunc(unclamped, "month"), day - 1)
    return F.when(F.day(anchor) <= 28, unclamped).otherwise(clamped)


def nth_date(recurrence: Column, anchor: Column, steps: Column) -> Column:
    """Return the date ``steps`` intervals after ``anchor``, or null for an unknown recurrence."""
    fortnightly_date = F.date_add(anchor, steps * FORTNIGHT_DAYS)
    monthly_date = add_months_iteratively(anchor, steps)
    return F.when(recurrence == FORTNIGHTLY, fortnightly_date).when(
        recurrence == MONTHLY, monthly_date
    )


def count_steps_through(recurrence: Column, anchor: Column, end_date: Column) -> Column:
    """Count occurrences after ``anchor`` through ``end_date`` inclusive; never negative or null."""
    fortnights = F.floor(F.datediff(end_date, anchor) / FORTNIGHT_DAYS).cast("int")
    months = calendar_months_between(anchor, end_date)
    whole_months = months - (add_months_iteratively(anchor, months) > end_date).cast(
        "int"
    )
    steps = F.when(recurrence == FORTNIGHTLY, fortnights).when(
        recurrence == MONTHLY, whole_months
    )
    return F.greatest(steps, F.lit(0))
