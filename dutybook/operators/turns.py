"""First-come, first-served, all-or-nothing slot allocation without row-by-row processing."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.operators.skew import join_skewed
from dutybook.sources.scratch import Scratch, stage


def allocate_slots_in_order(
    claims: DataFrame, occupied: DataFrame, slot_cols: Sequence[str]
) -> DataFrame:
    """Allocate slots in ``turn`` order and return the ``turn`` of each granted request.

    ``claims`` has one row per ``turn`` and slot, with the row count for that turn in ``wanted``.
    ``occupied`` holds the slots already in use. A request gets either all of its slots or none.

    Each iteration grants the requests that rank first for all their slots and drops those that
    conflict with them. Independent requests are resolved in the same iteration, so the number of
    iterations equals the length of the longest chain of dependent grants.
    """
    with Scratch(claims.sparkSession) as scratch:
        granted = []
        while not (
            claims := scratch.stage(
                _filter_unblocked_claims(claims, occupied, slot_cols)
            )
        ).isEmpty():
            earliest_claims = claims.groupBy(*slot_cols).agg(
                F.min("turn").alias("turn"), F.min_by("wanted", "turn").alias("wanted")
            )
            candidates = earliest_claims.withColumn(
                "led", F.count("*").over(Window.partitionBy("turn"))
            )
            occupied = scratch.stage(candidates.filter("led = wanted"))
            granted.append(occupied.select("turn"))
        return stage(reduce(DataFrame.union, granted, claims.select("turn")).distinct())


def _filter_unblocked_claims(
    claims: DataFrame, occupied: DataFrame, slot_cols: Sequence[str]
) -> DataFrame:
    blocked = (
        join_skewed(claims, occupied.select(*slot_cols), slot_cols, "left_semi")
        .select("turn")
        .distinct()
    )
    return claims.join(blocked, "turn", "left_anti")
