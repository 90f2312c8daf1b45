"""Streaming attendance monitoring over the visit change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutybook.defaults import ATTENDANCE_THRESHOLD, YEAR
from dutybook.functions.attendance import is_below_threshold, rate_pct, is_completed
from dutybook.functions.wallclock import in_year
from dutybook.operators.agency.attendance import (
    COUNT_COLUMNS,
    FACT_COLUMNS,
    count_visits,
)
from dutybook.operators.changes import is_delete, get_latest_changes
from dutybook.sources.keyed import KeyedTable
from dutybook.sources.raw import RawTables
from dutybook.sources.sinks import (
    OutputFolder,
    get_part_name,
    run_in_parallel,
    create_empty_df,
)
from dutybook.streaming.job import StreamJob

RATES_SCHEMA = (
    "worker_id bigint, total_visits bigint, done_visits bigint, rate_pct double, "
    "below_threshold boolean"
)
# Each visit's state before and after its latest change. A null worker means it is not counted.
_LEDGER_SCHEMA = (
    "visit_id bigint, change_id bigint, worker_id bigint, done boolean, "
    "old_worker_id bigint, old_done boolean"
)


class AttendanceMonitor(StreamJob):
    """Maintains each worker's attendance rate for one year in ``rates`` and appends to ``alerts``.

    Stored visits are aggregated once. Each change then retracts the visit's previous contribution
    and adds its new one. The feed has no before image, so the previous state comes from
    ``ledger``, which is seeded with three columns of the year's stored visits. The stored visits
    are not read again.

    A batch emits an alert for each worker who appears in its inserts or updates and is below the
    threshold after the batch is applied. Deletes update the rates but do not trigger alerts.
    """

    def __init__(
        self,
        out: OutputFolder,
        visits: DataFrame,
        year: int,
        threshold: int = ATTENDANCE_THRESHOLD,
    ):
        super().__init__(out)
        self.year = year
        self.threshold = threshold
        self.stored = visits.filter(in_year("visit_date", year))
        self.ledger = KeyedTable(
            self.spark, out.path_of("ledger"), _LEDGER_SCHEMA, ["visit_id"]
        )
        self.rates = KeyedTable(
            self.spark, out.path_of("rates"), RATES_SCHEMA, ["worker_id"]
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        snapshot = self.stored.select(
            "visit_id", "worker_id", is_completed().alias("done")
        )
        entries = create_empty_df(self.spark, _LEDGER_SCHEMA).unionByName(
            snapshot, allowMissingColumns=True
        )
        run_in_parallel(
            self.spark,
            lambda: self.ledger.seed(entries),
            lambda: self.rates.seed(self._rated(count_visits(self.stored))),
        )
        return super().start(*streams, every=every)

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.select("change_id", "op", "visit_id", *FACT_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        ledger_updates = self.ledger.upsert(self._moves(batch, batch_id), batch_id)
        deltas = ledger_updates.selectExpr("worker_id", "1", "int(done)").union(
            ledger_updates.selectExpr("old_worker_id", "-1", "-int(old_done)")
        )
        deltas = deltas.toDF("worker_id", *COUNT_COLUMNS).filter(
            F.isnotnull("worker_id")
        )
        counts = self.rates.added_to(
            deltas, batch_id, **{name: F.sum(name) for name in COUNT_COLUMNS}
        )
        self.rates.upsert(self._rated(counts), batch_id)

        worker_ids = batch.filter(~is_delete()).select("worker_id").distinct()
        low_rates = self.rates.read(before=batch_id + 1, matching=worker_ids).filter(
            "below_threshold"
        )
        alerts = low_rates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.out.write(get_part_name("alerts", batch_id), alerts)

    def result(self) -> DataFrame:
        """Return the current rate for each worker with at least one visit in the year."""
        return self.rates.read().filter("total_visits > 0")

    def alerts(self) -> DataFrame:
        """Return all alerts, each with the worker's attendance metrics after that batch."""
        return self.out.read_appended("alerts", f"{RATES_SCHEMA}, batch_id bigint")

    def _rated(self, counts: DataFrame) -> DataFrame:
        metrics = {
            "rate_pct": rate_pct(),
            "below_threshold": is_below_threshold(self.threshold),
        }
        return counts.withColumns(metrics)

    def _moves(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's ledger updates, skipping stale and duplicate changes."""
        counted_worker_id = F.when(
            ~is_delete() & in_year("visit_date", self.year), F.col("worker_id")
        )
        changes = batch.select(
            "visit_id",
            "change_id",
            counted_worker_id.alias("worker_id"),
            is_completed().alias("done"),
        )
        changed_ids = batch.select("visit_id").distinct()
        existing_entries = self.ledger.read(before=batch_id, matching=changed_ids)
        previous_states = get_latest_changes(existing_entries, "visit_id").selectExpr(
            "visit_id",
            "change_id AS old_change_id",
            "worker_id AS old_worker_id",
            "done AS old_done",
        )
        updates = get_latest_changes(changes, "visit_id").join(
            previous_states, "visit_id", "left"
        )
        return updates.filter("old_change_id IS NULL OR change_id > old_change_id")


def attendance_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    year: int = YEAR,
    threshold: int = ATTENDANCE_THRESHOLD,
) -> DataFrame:
    """Update worker attendance from the visit change feed, emit alerts and return the rates."""
    raw = RawTables(spark, data_dir)
    out = OutputFolder(
        spark,
        out_dir,
        "attendance_monitor",
        data_dir=data_dir,
        year=year,
        threshold=threshold,
    )
    job = AttendanceMonitor(out, raw["visits"], year, threshold)
    return job.run(raw.stream("visit_changes"), every=every)
