"""Global sequential row numbering without moving the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.sources.scratch import pin

SLICE_ID = "_slice"
SLICE_POSITION = "_place"

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` into sorted slices of roughly equal size.

    Adds ``SLICE_ID``, which increases with the sort order, and ``SLICE_POSITION``, the row's
    zero-based position in its slice. Ties are broken by source partition, so even large numbers of
    identical rows are spread out. Spark resamples the range boundaries on every evaluation, so the
    result is materialized with ``pin``.
    """
    sort_cols = [*order_by, "_origin"]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    sorted_df = (
        tagged_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_origin")
    )
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    return pin(
        sorted_df.withColumns(
            {SLICE_ID: F.spark_partition_id(), SLICE_POSITION: position}
        )
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    block: str | None = None,
) -> DataFrame:
    """Add ``id_col`` with consecutive ids from ``start``, with the rows sorted by ``order_by``.

    If ``block`` names a column, each row reserves that many ids and is assigned the first of them.
    The output order is then not guaranteed.
    """
    sliced_df = sort_into_slices(df, order_by)
    if block is None:
        block_size = F.lit(1)
        offset_in_slice = F.col(SLICE_POSITION)
    else:
        block_size = F.col(block)
        offset_in_slice = (
            F.sum(block_size).over(Window.partitionBy(SLICE_ID).orderBy(SLICE_POSITION))
            - block_size
        )

    # Safe to collect: one value per slice, so at most one per shuffle partition.
    slice_sizes = dict(sliced_df.groupBy(SLICE_ID).agg(F.sum(block_size)).collect())
    slice_starts = [start]
    for slice_id in range(max(slice_sizes, default=0)):
        slice_starts.append(slice_starts[-1] + slice_sizes.get(slice_id, 0))
    slice_start = F.from_json(F.lit(str(slice_starts)), "array<bigint>")[
        F.col(SLICE_ID)
    ]
    return sliced_df.withColumn(id_col, slice_start + offset_in_slice).drop(
        SLICE_ID, SLICE_POSITION
    )


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]
