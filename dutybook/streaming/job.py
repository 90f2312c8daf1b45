"""Base class for streaming jobs: checkpoints, triggers and replay-safe micro-batch handling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dutybook.session import RECOMMENDED_SETTINGS, STATE_STORE_SETTING
from dutybook.sources.scratch import releasing
from dutybook.sources.sinks import OutputFolder, create_empty_df


class StreamJob(ABC):
    """A streaming query whose micro-batches update tables in one output folder.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. Writes are
    idempotent per batch ID, so no row is lost or counted twice.
    """

    output_mode = "append"
    # Disable only if ``transform`` is stateless.
    cache_batches = True

    def __init__(self, out: OutputFolder):
        self.out = out
        self.spark = out.spark

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset.

        Uses RocksDB if no state store is configured, as Spark's default keeps state on the heap.
        """
        if self.spark.conf.get(STATE_STORE_SETTING, None) is None:
            self.spark.conf.set(
                STATE_STORE_SETTING, RECOMMENDED_SETTINGS[STATE_STORE_SETTING]
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.out.path_of("checkpoint"))
            .foreachBatch(self._hand_over)
            .trigger(**trigger)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, await termination and return ``result()``."""
        with releasing(self.spark):
            query = self.start(*streams, every=every)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()

    def _hand_over(self, batch: DataFrame, batch_id: int) -> None:
        if not self.cache_batches:
            self._write(batch, batch_id)
            return
        # A stateful stream runs in a cloned session with AQE disabled. The union rebinds the batch
        # to the job's session, where AQE splits skewed joins and coalesces shuffle partitions.
        rebound_batch = create_empty_df(self.spark, batch.schema).union(batch.persist())
        try:
            # Spark commits streaming state only after the batch is fully consumed. The count forces
            # this even on a replay whose outputs already exist.
            if batch.count():
                self._write(rebound_batch, batch_id)
        finally:
            batch.unpersist()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        with releasing(self.spark):
            self.write_batch(batch, batch_id)
