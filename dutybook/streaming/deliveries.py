"""Deduplication for exactly-once processing of at-least-once sources."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, keeping the first row to arrive.

    Duplicates can arrive arbitrarily late, so there is no watermark and state holds every key seen.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, with no partial
    aggregation. Dropping exact duplicates within each Arrow batch first reduces the shuffle
    volume when there are many redeliveries.
    """

    # A nested function is serialized by value, so executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
