"""Streaming jobs for time clock data."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.catalog import SHIFTS
from dutybook.functions.wallclock import (
    EPOCH,
    HOUR_US,
    MICROSECOND,
    from_micros,
    to_micros,
)
from dutybook.operators.timeclock.punches import (
    PUNCH_KEY_COLUMNS,
    find_unclosed_punches,
)
from dutybook.operators.timeclock.timesheets import compute_weekly_hours
from dutybook.sources.keyed import KeyedTable
from dutybook.sources.raw import RawTables
from dutybook.sources.scratch import stage
from dutybook.sources.sinks import OutputFolder, get_part_name
from dutybook.streaming.deliveries import deduplicate_stream
from dutybook.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Initial watermark for a stream with no events yet.
_MIN_TIMESTAMP_US = (datetime.min - EPOCH) // MICROSECOND


class WeeklyHours(StreamJob):
    """Maintains time worked and shift counts per employee and week in ``weekly_hours``.

    Exact duplicates are dropped, and late records still update their week.
    """

    output_mode = "update"

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.totals = KeyedTable(
            self.spark,
            out.path_of("weekly_hours"),
            "employee_id bigint, week_start date, closed_shifts bigint, open_shifts bigint, "
            "worked_us bigint",
            key=["employee_id", "week_start"],
        )

    def transform(self, shifts: DataFrame) -> DataFrame:
        valid_shifts = shifts.dropna(subset=["employee_id", "clock_in"])
        return compute_weekly_hours(deduplicate_stream(valid_shifts, SHIFTS.columns))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class OverdueShifts(StreamJob):
    """Appends to ``alerts`` each in-punch with no matching out-punch within ``max_hours``.

    Takes an in-punch stream and an out-punch stream, both in event-time order. Each stream's
    watermark is its latest punch time. An in-punch is evaluated once its own watermark has passed
    it and the out-punch watermark has passed its deadline. A punch without IDs is a heartbeat that
    only advances an idle stream's watermark. If ``until`` is set, only deadlines before that time
    are evaluated.

    A punch older than its stream's watermark from previous batches goes to ``late_punches``, with
    a warning. A late in-punch is not evaluated, as its out-punch may have been evicted from state.
    A late out-punch still closes a pending shift, but cannot retract an alert.

    Punches that match within a batch are resolved immediately. Each batch keeps only open shifts
    and out-punches ahead of the in-punch watermark in ``waiting``, whereas a stream-stream join
    would buffer every punch in a backlog before evicting any.
    """

    def __init__(
        self, out: OutputFolder, max_hours: int = 16, until: datetime | None = None
    ):
        super().__init__(out)
        self.limit_us = max_hours * HOUR_US
        self.until_us = ((until or datetime.max) - EPOCH) // MICROSECOND

    def transform(self, in_punches: DataFrame, out_punches: DataFrame) -> DataFrame:
        tagged_in_punches = in_punches.withColumn("is_in", F.lit(True))
        punches = tagged_in_punches.unionByName(
            out_punches.withColumn("is_in", F.lit(False))
        )
        return punches.select(
            *PUNCH_KEY_COLUMNS, "is_in", to_micros(F.col("punched_at")).alias("at")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self.out.read_latest("waiting", batch.schema, before=batch_id)
        event_time, is_in = F.col("at"), F.col("is_in")
        in_watermark, out_watermark = _get_latest_punch_times(previous_state)
        is_late = event_time < F.when(is_in, in_watermark).otherwise(out_watermark)
        late = (
            batch.filter(is_late)
            .dropna()
            .withColumn("punched_at", from_micros(event_time))
            .drop("at")
        )

        punches = batch.filter(~(is_in & is_late)).union(previous_state)
        in_watermark, out_watermark = _get_latest_punch_times(punches)
        is_due = (event_time < in_watermark) & (
            event_time + self.limit_us < min(out_watermark, self.until_us)
        )
        unclosed = stage(find_unclosed_punches(punches.dropna(), self.limit_us))
        # Retain each stream's latest punches so its watermark survives batches where it is idle.
        recent = punches.filter(
            (event_time >= in_watermark) | (~is_in & (event_time == out_watermark))
        )
        tables = {
            "alerts": unclosed.filter(is_due).select(
                *PUNCH_KEY_COLUMNS, from_micros(event_time).alias("clock_in")
            ),
            "waiting": recent.unionByName(unclosed.filter(~is_due)).distinct(),
        }
        if not late.isEmpty():
            log.warning("batch %d has punches out of order; see late_punches", batch_id)
            tables["late_punches"] = late
        self.out.write_all(
            {get_part_name(name, batch_id): df for name, df in tables.items()}
        )

    def late_punches(self) -> DataFrame:
        """Return all punches that arrived out of order."""
        schema = "shift_id bigint, employee_id bigint, is_in boolean, punched_at timestamp_ntz"
        return self.out.read_appended("late_punches", schema)

    def result(self) -> DataFrame:
        schema = "shift_id bigint, employee_id bigint, clock_in timestamp_ntz"
        return self.out.read_appended("alerts", schema)


def _get_latest_punch_times(punches: DataFrame) -> tuple[int, int]:
    """Return the latest in-punch and out-punch times, in epoch microseconds."""
    latest_times = dict(punches.groupBy("is_in").max("at").dropna().collect())
    return latest_times.get(True, _MIN_TIMESTAMP_US), latest_times.get(
        False, _MIN_TIMESTAMP_US
    )


def stream_overdue_shifts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Match ``in_punches`` to ``out_punches`` and alert on shifts still open after 16 hours."""
    raw = RawTables(spark, data_dir)
    out = OutputFolder(spark, out_dir, "overdue_shifts", data_dir=data_dir, until=until)
    job = OverdueShifts(out, until=until)
    return job.run(raw.stream("in_punches"), raw.stream("out_punches"), every=every)


def stream_hours_worked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each employee's weekly hours and open shift count as records arrive."""
    job = WeeklyHours(OutputFolder(spark, out_dir, "weekly_hours", data_dir=data_dir))
    return job.run(RawTables(spark, data_dir).stream("shifts"), every=every)
