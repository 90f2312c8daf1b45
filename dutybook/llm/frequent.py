"""Collect the top rows of a frequency table, limited to a size that is safe to broadcast."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 8


def collect_most_frequent(df: DataFrame, frequency_col: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest positive values of ``frequency_col``.

    The cutoff comes from a histogram of a few hundred buckets, so no task sorts or merges the
    candidates. A bucket that would exceed the limit is excluded entirely. ``df`` is scanned twice.
    """
    bucket = F.floor(F.log2(frequency_col) * _BUCKETS_PER_DOUBLING)
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    excluded_buckets = (
        bucket_id
        for (bucket_id, _), total in zip(histogram, running_totals)
        if total > limit
    )
    return df.filter(bucket > next(excluded_buckets, -1)).toArrow().combine_chunks()
