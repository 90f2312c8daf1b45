"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that no time zone can change.

Several built-ins first convert such a value to the session's zone, where daylight saving skips and
repeats hours. These expressions never do.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MINUTE_US = timedelta(minutes=1) // MICROSECOND
HOUR_US = timedelta(hours=1) // MICROSECOND
DAY_US = timedelta(days=1) // MICROSECOND

_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def moment(value: datetime) -> Column:
    """A wall-clock literal."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; negative when ``end`` comes first."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND_SQL))


def to_micros(timestamp: Column) -> Column:
    """Microseconds since the wall clock showed 1970-01-01 00:00."""
    return micros_between(moment(EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """The inverse of ``to_micros``."""
    return moment(EPOCH) + F.expr(_MICROSECOND_SQL) * micros


def floor_to(micros: Column, step: int) -> Column:
    """The last multiple of ``step`` at or before ``micros``."""
    return micros - F.pmod(micros, F.lit(step))


def ceil_to(micros: Column, step: int) -> Column:
    """The first multiple of ``step`` at or after ``micros``."""
    return micros + F.pmod(-micros, F.lit(step))


def day_of(name: str) -> Column:
    """The date of a date or timestamp column."""
    return F.col(name).cast("date")


def format_date(day: Column) -> Column:
    """A date as DD/MM/YYYY; null for null."""
    printed = F.format_string("%02d/%02d/%04d", F.day(day), F.month(day), F.year(day))
    return F.when(day.isNotNull(), printed)


def month_start(name: str) -> Column:
    """The first day of the month of a date or timestamp column."""
    return F.trunc(day_of(name), "month")


def week_start(name: str) -> Column:
    """The Monday on or before a date or timestamp column."""
    return F.trunc(day_of(name), "week")


def calendar_months_between(earlier: Column, later: Column) -> Column:
    """The number of calendar months from the month of one date to that of another."""
    return 12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)


def in_year(name: str, year: int) -> Column:
    """Whether a date lies in ``year``, written as a range so that it reaches the file scan."""
    return F.col(name).between(date(year, 1, 1), date(year, 12, 31))


def weekdays_between(first_day: Column, last_day: Column) -> Column:
    """The number of Mondays to Fridays from ``first_day`` through ``last_day``."""
    weeks = F.datediff(F.trunc(last_day, "week"), F.trunc(first_day, "week")) / 7
    before_first = F.least(F.weekday(first_day), F.lit(5))
    through_last = F.least(F.weekday(last_day) + 1, F.lit(5))
    return (5 * weeks + through_last - before_first).cast("int")
