"""Updates and deletes. Parquet files are immutable, so each describes the next snapshot."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.operators.skew import flag_matches, look_up
from dutybook.operators.spec import RuleViolation


def update_rows(
    df: DataFrame,
    keys_df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply ``assignments`` to the rows that match ``keys_df`` and satisfy ``condition``.

    All expressions are evaluated against the pre-update values. Adds an ``updated`` flag.
    """
    key_flagged_df = flag_matches(df, keys_df.distinct(), "updated")
    update_flagged_df = key_flagged_df.withColumn(
        "updated", F.col("updated") & condition.eqNullSafe(True)
    )
    update_exprs = {
        name: F.when(F.col("updated"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return update_flagged_df.withColumns(update_exprs)


def add_hash_column(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Add ``target_col`` with the lowercase hex MD5 digest of ``source_col``, preserving nulls.

    Unsalted MD5 matches what the blog stores. It is not a secure way to store passwords.
    """
    return df.withColumn(target_col, F.md5(source_col))


def delete_rows(
    df: DataFrame,
    keys_df: DataFrame,
    children: Sequence[DataFrame] = (),
    on_error: Literal["keep", "raise"] = "keep",
) -> DataFrame:
    """Label each row with the outcome of a non-cascading delete of the keys in ``keys_df``.

    Adds ``child_rows``, the number of rows in ``children`` that reference the row through the same
    column names, and ``outcome``: ``kept`` if unmatched, ``blocked`` if referenced, or ``deleted``.
    With ``on_error="raise"``, any blocked row fails the whole delete.
    """
    key_cols = keys_df.columns
    child_keys = reduce(
        DataFrame.union,
        [child.select(*key_cols) for child in children],
        keys_df.limit(0),
    )
    counted_df = look_up(
        df,
        child_keys.groupBy(*key_cols).agg(F.count("*").alias("child_rows")),
        key_cols,
    )
    flagged_df = flag_matches(
        counted_df.fillna(0, ["child_rows"]), keys_df.distinct(), "_listed"
    )
    outcome = F.when(~F.col("_listed"), "kept").when(F.col("child_rows") > 0, "blocked")
    result_df = flagged_df.withColumn("outcome", outcome.otherwise("deleted")).drop(
        "_listed"
    )
    if on_error == "raise" and (
        row := result_df.filter("outcome = 'blocked'").select(*key_cols).first()
    ):
        raise RuleViolation(f"other rows still point to {row.asDict()}")
    return result_df
