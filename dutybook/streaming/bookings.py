"""Streaming jobs for recurring visit requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutybook.operators.agency import scheduling
from dutybook.sources.keyed import KeyedTable
from dutybook.sources.raw import RawTables
from dutybook.sources.scratch import stage
from dutybook.sources.sinks import OutputFolder, get_part_name, run_in_parallel
from dutybook.streaming.deliveries import deduplicate_stream
from dutybook.streaming.job import StreamJob


class BookingCalendar(StreamJob):
    """Maintains requested visit counts per worker and month in ``calendar``.

    Requests with an invalid recurrence go to ``quarantine``.
    """

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.calendar = KeyedTable(
            self.spark,
            out.path_of("calendar"),
            "worker_id bigint, month_start date, visit_count bigint, request_count bigint",
            key=["worker_id", "month_start"],
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(requests, ["request_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        monthly_totals = self.calendar.added_to(
            scheduling.monthly_load(batch),
            batch_id,
            visit_count=F.sum("visit_count"),
            request_count=F.sum("request_count"),
        )
        invalid_requests = scheduling.check_period(batch)
        run_in_parallel(
            self.spark,
            lambda: self.calendar.upsert(monthly_totals, batch_id),
            lambda: self.out.write(
                get_part_name("quarantine", batch_id), invalid_requests
            ),
        )

    def result(self) -> DataFrame:
        return self.calendar.read()


class ConflictFreeBookings(StreamJob):
    """Books each incoming request if all of its dates are available. Decisions are final.

    Requests in a batch are processed in order of ``delivery_no`` and ``arrival_id``, so source
    files must arrive in that order too. Only the first record per ``request_id`` is processed. The
    job maintains ``decisions``, appends to ``booked_visits``, and tracks the days occupied by
    stored visits and new bookings in ``busy_days``.
    """

    def __init__(self, out: OutputFolder, visits: DataFrame):
        super().__init__(out)
        self.visits = visits
        self.decisions = KeyedTable(
            self.spark,
            out.path_of("decisions"),
            "request_id bigint, delivery_no int, date_count int, outcome string, "
            "worker_id bigint, home_id bigint, recurrence string, anchor date",
            key=["request_id"],
        )
        self.busy_days = KeyedTable(
            self.spark,
            out.path_of("busy_days"),
            "worker_id bigint, visit_date date",
            key=["worker_id", "visit_date"],
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self.busy_days.seed(self.visits.select(*self.busy_days.key).dropna().distinct())
        return super().start(*streams, every=every)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        sort_key = F.struct("delivery_no", "arrival_id")
        arrival_no = F.row_number().over(
            Window.partitionBy("request_id").orderBy(sort_key)
        )
        deduplicated = batch.withColumn("arrival_no", arrival_no).filter(
            "arrival_no = 1"
        )
        processed = self.decisions.read(
            before=batch_id, matching=deduplicated.select("request_id")
        )
        new_requests = stage(deduplicated.join(processed, "request_id", "left_anti"))

        busy_days = self.busy_days.read(
            before=batch_id, matching=new_requests.select("worker_id").distinct()
        )
        decisions = scheduling.decide_without_clashes(new_requests, busy_days, sort_key)
        booked = self.decisions.upsert(decisions, batch_id).filter("outcome = 'booked'")
        visits = scheduling.as_bookings(
            scheduling.expand_dates(booked), "request_id", "visit_no"
        )
        self.busy_days.upsert(
            self.out.write(get_part_name("booked_visits", batch_id), visits), batch_id
        )

    def result(self) -> DataFrame:
        return self.decisions.read().select(
            "request_id", "delivery_no", "date_count", "outcome"
        )


def stream_booking_without_clashes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Book incoming ``live_requests`` unless they would double-book a worker on any day."""
    raw = RawTables(spark, data_dir)
    out = OutputFolder(spark, out_dir, "clash_free_bookings", data_dir=data_dir)
    return ConflictFreeBookings(out, raw["visits"]).run(
        raw.stream("live_requests"), every=every
    )


def stream_booking_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Expand incoming scheduling requests and update each worker's monthly workload."""
    job = BookingCalendar(
        OutputFolder(spark, out_dir, "booking_calendar", data_dir=data_dir)
    )
    return job.run(RawTables(spark, data_dir).stream("schedule_requests"), every=every)
