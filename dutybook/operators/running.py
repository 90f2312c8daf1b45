"""Skew-aware ordered window measures that spread a hot key across tasks.

Regular keys use a plain window. Hot keys are range-partitioned into sorted slices; the window runs
within each slice, and the result is then combined with aggregates from the neighbouring slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dutybook.operators.numbering import SLICE_POSITION, SLICE_ID, sort_into_slices
from dutybook.operators.skew import find_hot_keys


@dataclass(frozen=True)
class WindowMeasure:
    """A window measure, split into a slice-local result and a carryover from the other slices."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> WindowMeasure:
    """Return the running total of a non-null ``value``, including the current row."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda local_sum, carryover: local_sum
        + F.coalesce(carryover, F.lit(0)),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return the maximum ``value`` over the preceding rows, or null for the first row."""
    return WindowMeasure(
        inside=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        carry=lambda summary, slice_window: F.max(summary).over(
            _preceding_frame(slice_window)
        ),
        combine=F.greatest,
    )


def next_value(value: Column) -> WindowMeasure:
    """Return the next row's ``value``, or null for the last row.

    ``value`` may be null only in a key's first row.
    """
    return WindowMeasure(
        inside=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, SLICE_POSITION),
        carry=lambda summary, slice_window: F.lead(summary).over(slice_window),
        combine=F.coalesce,
    )


def add_window_measures(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    sized_like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` over a window partitioned by a non-null ``key`` and ordered by ``order_by``.

    ``df`` is read more than once. Pass a cheaper table with the same hot keys as ``sized_like`` to
    use it for skew detection instead.
    """
    is_hot = find_hot_keys(sized_like or df, *key)
    if is_hot is None:
        return _add_local_measures(
            df, Window.partitionBy(*key).orderBy(*order_by), measures
        )

    sliced_df = sort_into_slices(df.filter(is_hot), [*key, *order_by])
    unsliced_df = df.filter(~is_hot).withColumn(SLICE_ID, F.lit(0))
    window = Window.partitionBy(*key, SLICE_ID).orderBy(*order_by)
    partial_df = _add_local_measures(
        unsliced_df.unionByName(sliced_df.drop(SLICE_POSITION)), window, measures
    )

    # Safe to broadcast: one row per hot key and slice it spans, under twice the partition count.
    carryover_df = F.broadcast(_compute_slice_carryover(sliced_df, key, measures))
    combined_measures = {
        name: measure.combine(F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    joined_df = partial_df.join(carryover_df, [*key, SLICE_ID], "left").withColumns(
        combined_measures
    )
    return joined_df.select(*partial_df.drop(SLICE_ID).columns)


def _add_local_measures(
    df: DataFrame, window: WindowSpec, measures: dict[str, WindowMeasure]
) -> DataFrame:
    return df.withColumns(
        {name: measure.inside(window) for name, measure in measures.items()}
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, key: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute each measure's carryover from the other slices, per key and slice."""
    summaries = [measure.summary.alias(name) for name, measure in measures.items()]
    slice_window = Window.partitionBy(*key).orderBy(SLICE_ID)
    carryover_cols = [
        measure.carry(F.col(name), slice_window).alias(name)
        for name, measure in measures.items()
    ]
    summary_df = sliced_df.groupBy(*key, SLICE_ID).agg(*summaries)
    return summary_df.select(
        *key, SLICE_ID, F.struct(*carryover_cols).alias("_carried")
    )
