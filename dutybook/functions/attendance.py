"""Attendance expressions for rows with ``total_visits`` and ``done_visits`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_completed() -> Column:
    """Return whether a visit was completed, treating a null outcome as missed."""
    return F.col("done").eqNullSafe(True)


def rate_pct() -> Column:
    """Return the percentage of visits completed, or 0 if there are no visits."""
    completed = F.col("done_visits").cast("double")
    return F.coalesce(F.try_divide(100 * completed, F.col("total_visits")), F.lit(0.0))


def is_below_threshold(threshold: int, min_visits: int = 1) -> Column:
    """Return whether attendance is below ``threshold`` percent over at least ``min_visits`` visits.

    The comparison uses integer arithmetic, so a rate exactly at the threshold is never flagged.
    With ``min_visits=0``, a worker with no visits is treated as having 0 percent attendance.
    """
    total = F.col("total_visits")
    completed = F.col("done_visits")
    return (total >= min_visits) & (
        100 * completed < threshold * F.greatest(total, F.lit(1))
    )
