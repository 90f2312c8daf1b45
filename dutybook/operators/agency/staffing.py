"""Double-booking detection, and reassignment of visits from workers facing dismissal."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.defaults import ATTENDANCE_THRESHOLD
from dutybook.functions.attendance import is_below_threshold
from dutybook.operators.agency.attendance import count_visits_in_year
from dutybook.operators.grouping import with_group_size
from dutybook.operators.running import add_window_measures, total
from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import Scratch, stage
from dutybook.sources.sinks import run_in_parallel

# Candidate workers per visit in the first pass, and the multiplier for each further pass.
INITIAL_DEPTH = 32
DEPTH_GROWTH = 4.0

_WORKER_DAY_KEY = ["worker_id", "visit_date"]
_AREA_KEY = ["city", "district"]
# Visits in the same slot share the same candidate workers.
_SLOT_KEY = ["visit_date", *_AREA_KEY]


def double_booked_workers(visits: DataFrame) -> DataFrame:
    """Find worker-days with multiple visits; ``home_count`` 1 suggests a duplicate submission."""
    worker_days = (
        visits.dropna(subset=_WORKER_DAY_KEY)
        .groupBy(*_WORKER_DAY_KEY)
        .agg(
            F.count("*").alias("visit_count"),
            F.count_distinct("home_id").alias("home_count"),
            F.min("visit_id").alias("first_visit_id"),
        )
    )
    return worker_days.filter("visit_count > 1")


def reassign_stranded_visits(
    visits: DataFrame,
    workers: DataFrame,
    homes: DataFrame,
    today: date,
    threshold: int = ATTENDANCE_THRESHOLD,
    depth: int = INITIAL_DEPTH,
) -> DataFrame:
    """Reassign the future visits of workers whose attendance this year is below ``threshold``.

    A replacement meets the threshold, has completed a visit in the same district, is free that day
    and gets at most one visit per day. ``new_worker_id`` is null only if no such worker remains.
    """
    spark = visits.sparkSession
    counts = count_visits_in_year(visits, today.year).join(
        workers, "worker_id", "left_semi"
    )
    areas = homes.select("home_id", *_AREA_KEY).dropna()
    future_visits = visits.filter(F.col("visit_date") > today)
    with Scratch(spark) as scratch:
        attendance = scratch.stage(
            counts.select("worker_id", is_below_threshold(threshold).alias("failing"))
        )
        affected = join_skewed(
            future_visits, attendance.filter("failing"), "worker_id", "left_semi"
        )
        with_area = look_up(affected, areas, "home_id").select(
            "visit_id", "worker_id", *_SLOT_KEY
        )
        to_reassign, worker_areas, booked_days = run_in_parallel(
            spark,
            lambda: scratch.stage(with_area),
            lambda: scratch.stage(
                _known_areas(visits, attendance.filter("NOT failing"), areas)
            ),
            lambda: scratch.stage(future_visits.select(*_WORKER_DAY_KEY).distinct()),
        )
        matches = _match_visits_to_workers(
            to_reassign.drop("worker_id"), worker_areas, booked_days, depth, scratch
        )
        original = to_reassign.selectExpr(
            "visit_id", "visit_date", "worker_id AS old_worker_id"
        )
        reassigned = matches.selectExpr("visit_id", "worker_id AS new_worker_id")
        return stage(original.join(reassigned, "visit_id", "left"))


def _known_areas(visits: DataFrame, workers: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the distinct areas in which each of ``workers`` has completed a visit."""
    worker_homes = visits.filter("done").select("worker_id", "home_id").distinct()
    eligible = join_skewed(worker_homes, workers, "worker_id", "left_semi")
    return (
        join_skewed(eligible, areas, "home_id")
        .select(*_AREA_KEY, "worker_id")
        .distinct()
    )


def _match_visits_to_workers(
    visits: DataFrame,
    worker_areas: DataFrame,
    booked_days: DataFrame,
    depth: float,
    scratch: Scratch,
) -> DataFrame:
    """Compute a maximal matching of visits to worker-days without a cross join.

    Each area has a list of eligible workers, ordered by an area-specific hash so that areas rarely
    try the same worker first. Each pass distributes a prefix of that list round-robin over the
    area's visits for each day, and later passes use longer prefixes. A visit stays pending until
    it is matched, or the whole list has been searched for its day and no worker is available.
    """
    hash_order = [F.xxhash64(*_AREA_KEY, "worker_id"), "worker_id"]
    lengths = worker_areas.groupBy(*_AREA_KEY).agg(F.count("*").alias("list_length"))
    worker_lists = scratch.stage(
        add_window_measures(worker_areas, _AREA_KEY, hash_order, place=total(F.lit(1)))
    )
    pending = scratch.stage(join_skewed(visits, lengths, _AREA_KEY))
    matches = pending.selectExpr(
        "visit_id", "visit_date", "bigint(NULL) AS worker_id"
    ).limit(0)
    while not pending.isEmpty():
        numbered = add_window_measures(
            pending, _SLOT_KEY, ["visit_id"], lane=total(F.lit(1))
        )
        candidates = _assign_candidate_workers(
            with_group_size(numbered, *_SLOT_KEY), worker_lists, depth
        )
        unavailable = booked_days.union(matches.select(*_WORKER_DAY_KEY))
        available = scratch.stage(
            join_skewed(candidates, unavailable, _WORKER_DAY_KEY, "left_anti")
        )
        matches = scratch.stage(matches.unionByName(_agree(available)))

        with_capacity = join_skewed(
            available, matches, _WORKER_DAY_KEY, "left_anti"
        ).select(*_SLOT_KEY)
        slots = pending.groupBy(*_SLOT_KEY, "list_length").count()
        partly_searched = slots.filter(
            F.col("list_length") / F.col("count") > depth
        ).select(*_SLOT_KEY)
        unmatched = pending.join(matches, "visit_id", "left_anti")
        retry_slots = with_capacity.union(partly_searched).distinct()
        pending = scratch.stage(
            join_skewed(unmatched, retry_slots, _SLOT_KEY, "left_semi")
        )
        depth *= DEPTH_GROWTH
    return matches


def _assign_candidate_workers(
    visits: DataFrame, worker_lists: DataFrame, depth: float
) -> DataFrame:
    """Assign up to ``depth`` candidates to each visit round-robin, without overlap in a slot."""
    max_position = F.least("list_length", F.col("group_size") * depth).cast("bigint")
    positions = F.when(
        F.col("lane") <= max_position, F.sequence("lane", max_position, "group_size")
    )
    candidates = join_skewed(
        visits.withColumn("place", F.explode(positions)),
        worker_lists,
        ["place", *_AREA_KEY],
    )
    workers_per_visit = (F.col("list_length") / F.col("group_size")).alias("choice")
    return candidates.select("visit_id", "worker_id", *_SLOT_KEY, workers_per_visit)


def _agree(free: DataFrame) -> DataFrame:
    """Run one matching round: each worker-day proposes to one visit, which accepts one proposal.

    The visit is chosen pseudo-randomly, weighted toward those with few candidates. If the most
    constrained visit always won, it would get every proposal and a pass would match only that one.
    """
    weighted_hash = F.shiftrightunsigned(
        F.xxhash64("visit_id", "worker_id"), 1
    ) * F.col("choice")
    proposals = free.groupBy(*_WORKER_DAY_KEY).agg(
        F.min_by("visit_id", weighted_hash).alias("visit_id")
    )
    selected_worker = F.min_by("worker_id", F.xxhash64(*_WORKER_DAY_KEY)).alias(
        "worker_id"
    )
    return proposals.groupBy("visit_id", "visit_date").agg(selected_worker)
