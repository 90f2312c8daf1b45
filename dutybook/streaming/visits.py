"""Streaming jobs that ingest the agency's visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutybook.catalog import VISITS
from dutybook.functions.wallclock import day_of
from dutybook.operators.changes import is_delete, get_latest_changes
from dutybook.operators.loading import VIOLATED_RULE, validate_values
from dutybook.sources.keyed import KeyedTable
from dutybook.sources.raw import VISIT_VALUES_SCHEMA, RawTables
from dutybook.sources.scratch import current_scratch
from dutybook.sources.sinks import OutputFolder, get_part_name
from dutybook.streaming.job import StreamJob


class VisitIntake(StreamJob):
    """Validates incoming visits, however late, and routes them to ``visits`` or ``quarantine``.

    On each start, worker and home IDs are copied to scratch tables bucketed by ID, so that a batch
    reads only the buckets it references.
    """

    cache_batches = False

    def __init__(self, out: OutputFolder, workers: DataFrame, homes: DataFrame):
        super().__init__(out)
        self.parents = {"workers": workers, "homes": homes}
        self._parent_ids: dict[str, KeyedTable] = {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        scratch = current_scratch(self.spark)
        for key in VISITS.foreign_keys:
            ids = KeyedTable(
                self.spark, scratch.new_path(), f"{key.column} bigint", [key.column]
            )
            ids.seed(
                self.parents[key.parent]
                .select(F.col(key.column).cast("bigint"))
                .distinct()
            )
            self._parent_ids[key.parent] = ids
        return super().start(*streams, every=every)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        referenced_ids = {
            parent: ids.read(matching=batch.select(*ids.key).distinct())
            for parent, ids in self._parent_ids.items()
        }
        validation = validate_values(batch, VISITS, referenced_ids)
        rejected = validation.rejected.withColumnRenamed(VIOLATED_RULE, "outcome")
        self.out.write_all(
            {
                get_part_name("visits", batch_id): validation.accepted,
                get_part_name("quarantine", batch_id): rejected,
            }
        )

    def result(self) -> DataFrame:
        """Return stored visit counts by recording date and outcome."""
        schema = "recorded_at timestamp_ntz, outcome string"
        accepted = self.out.read_appended("visits", schema).withColumn(
            "outcome", F.lit("accepted")
        )
        all_visits = accepted.union(self.out.read_appended("quarantine", schema))
        grouped = all_visits.groupBy(
            day_of("recorded_at").alias("recorded_on"), "outcome"
        )
        return grouped.agg(F.count("*").alias("visit_count"))


class VisitUpsert(StreamJob):
    """Upserts the latest state of each changed visit into ``visit_states``.

    Rows are versioned by change ID rather than batch order, and deletes are kept as tombstones.
    Late or duplicate changes therefore cannot overwrite newer data, and the stream is stateless.
    """

    cache_batches = False

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.states = KeyedTable(
            self.spark,
            out.path_of("visit_states"),
            f"visit_id bigint, last_change_id bigint, deleted boolean, {VISIT_VALUES_SCHEMA}",
            key=["visit_id"],
            version="last_change_id",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        value_columns = [
            F.when(~is_delete(), F.col(name)).alias(name) for name in VISITS.values
        ]
        states = get_latest_changes(batch, "visit_id").select(
            "visit_id",
            F.col("change_id").alias("last_change_id"),
            is_delete().alias("deleted"),
            *value_columns,
        )
        self.states.upsert(states, batch_id)

    def result(self) -> DataFrame:
        return self.states.read()


def stream_visit_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming visits and return the counts per day and outcome."""
    raw = RawTables(spark, data_dir)
    out = OutputFolder(spark, out_dir, "visit_intake", data_dir=data_dir)
    job = VisitIntake(out, raw.members("worker"), raw["homes"])
    return job.run(raw.stream("visits"), every=every)


def stream_visit_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest state of each visit from the change feed."""
    job = VisitUpsert(OutputFolder(spark, out_dir, "visit_upsert", data_dir=data_dir))
    return job.run(RawTables(spark, data_dir).stream("visit_changes"), every=every)
