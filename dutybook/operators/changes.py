"""Change data capture (CDC) feeds: rows of ``change_id``, ``op``, a key and after-image values.

``change_id`` defines the write order. A feed may deliver a change late or more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.operators.running import next_value, add_window_measures, total
from dutybook.operators.skew import flag_matches
from dutybook.sources.scratch import stage

INSERT = "I"
DELETE = "D"


def is_delete() -> Column:
    """Return whether a change is a delete. Any other ``op`` is a full-row upsert."""
    return F.col("op") == DELETE


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_id`` for each key.

    Spark also applies this limit before the shuffle, so a hot key shuffles one row per task.
    """
    latest_window = Window.partitionBy(key).orderBy(F.desc("change_id"))
    ranked = changes.withColumn("_age", F.row_number().over(latest_window))
    return ranked.filter("_age = 1").drop("_age")


def get_changed_rows(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key appears in the change feed."""
    return table.join(changes.select(key).distinct(), key, "left_semi")


def merge_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    created_at_col: str | None = None,
) -> DataFrame:
    """Apply the change feed to ``table`` and add ``last_change_id`` (null for unchanged rows).

    ``created_at_col`` names a table column that is absent from the feed. Existing rows keep their
    value, and new rows use the ``changed_at`` of their latest change.
    """
    upserts = get_latest_changes(changes, key).filter(~is_delete())
    if created_at_col:
        creation_times = (
            get_changed_rows(table, changes, key)
            .groupBy(key)
            .agg(F.min(created_at_col).alias("_at"))
        )
        upserts = upserts.join(creation_times, key, "left")
        upserts = upserts.withColumn(created_at_col, F.coalesce("_at", "changed_at"))
        value_cols = [*value_cols, created_at_col]
    unchanged = table.join(changes.select(key).distinct(), key, "left_anti")
    return unchanged.select(key, *value_cols).unionByName(
        upserts.select(key, *value_cols, F.col("change_id").alias("last_change_id")),
        allowMissingColumns=True,
    )


def build_version_history(
    table: DataFrame, changes: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with each row version's ``version_no`` and change id range.

    ``from_change_id`` is null for rows from ``table``, and ``to_change_id`` is null for current
    versions. A delete closes a version without creating a new one.
    """
    initial_versions = table.select(key, *value_cols, F.lit(True).alias("is_version"))
    change_events = changes.select(
        key, *value_cols, (~is_delete()).alias("is_version"), "change_id"
    )
    timeline = add_window_measures(
        initial_versions.unionByName(
            change_events.distinct(), allowMissingColumns=True
        ),
        [key],
        [F.asc_nulls_first("change_id")],
        sized_like=changes,
        version_no=total(F.col("is_version").cast("int")),
        to_change_id=next_value(F.col("change_id")),
    )
    return timeline.filter("is_version").select(
        key,
        F.col("version_no").cast("int"),
        F.col("change_id").alias("from_change_id"),
        "to_change_id",
        *value_cols,
    )


def find_feed_anomalies(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return changes that indicate a missing earlier change, with an ``anomaly`` column.

    The anomaly is ``already_exists`` for an insert of an existing row, and ``no_such_row`` for any
    other operation on a nonexistent row.
    """
    changed_rows = stage(get_changed_rows(table.select(key), changes, key))
    closing_ids = build_version_history(changed_rows, changes, key, []).selectExpr(
        "to_change_id AS change_id"
    )
    flagged = flag_matches(
        changes.select("change_id", "op", key).distinct(), closing_ids, "existed"
    )
    anomaly = F.when(F.col("existed"), "already_exists").otherwise("no_such_row")
    anomalous_changes = flagged.filter(F.col("existed") == (F.col("op") == INSERT))
    return anomalous_changes.withColumn("anomaly", anomaly).drop("existed")
