"""Root cause analysis of visits rejected during a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.operators.loading import VIOLATED_RULE
from dutybook.operators.skew import flag_matches


def lost_visits_by_cause(
    quarantine: Mapping[str, DataFrame], homes: DataFrame
) -> DataFrame:
    """Per rejected worker, owner and home, count the visits whose first violation traces to it.

    ``quarantine`` holds the rejected rows by table, and ``homes`` the accepted homes. Each visit is
    attributed once, with its worker taking precedence over its home. If a home was rejected only
    because its owner was, its visits are attributed to the owner. ``recoverable_visits`` counts
    the ``lost_visits`` that require no other row to be fixed.
    """

    def count_orphans(table: str, join_key: str, rule: str) -> DataFrame:
        orphans = visits.filter(F.col(VIOLATED_RULE) == rule).groupBy(join_key)
        counts = orphans.agg(
            F.count("*").alias("lost"), F.count_if("has_home").alias("housed")
        )
        return quarantine[table].dropDuplicates([join_key]).join(counts, join_key)

    visits = flag_matches(quarantine["visits"], homes.select("home_id"), "has_home")
    workers = count_orphans("workers", "worker_id", "unknown_worker")
    owners = quarantine["owners"].select("owner_id").distinct()
    rejected_homes = flag_matches(
        count_orphans("homes", "home_id", "unknown_home"), owners, "bad_owner"
    )
    caused_by_owner = F.col("bad_owner") & (F.col(VIOLATED_RULE) == "unknown_owner")
    invalid_homes = rejected_homes.filter(~caused_by_owner)
    root_causes = (
        workers.selectExpr(
            "'workers' AS source_table", "worker_id AS row_id", "lost", "housed"
        )
        .union(
            rejected_homes.filter(caused_by_owner).selectExpr(
                "'owners'", "owner_id", "lost", "lost"
            )
        )
        .union(
            invalid_homes.selectExpr(
                "'homes'", "home_id", "lost", "if(bad_owner, 0, lost)"
            )
        )
    )
    return root_causes.groupBy("source_table", "row_id").agg(
        F.sum("lost").alias("lost_visits"), F.sum("housed").alias("recoverable_visits")
    )
