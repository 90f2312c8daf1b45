"""Utilities for skewed tables, where one key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Session config for the maximum number of rows of one key that a single task should process.
HOT_KEY_ROWS_SETTING = "spark.dutybook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the configured row count above which a key is spread across tasks."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, *key_cols: str) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Counts are estimated from a sample, since they affect only partitioning and never the results.
    Hot keys are capped at the shuffle partition count, as any further key has fewer rows than an
    average partition.
    """
    threshold = get_hot_key_threshold(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*key_cols)
    sample_counts = (
        df.select(*key_cols).sample(fraction, seed=0).groupBy(key_hash).count()
    )
    hot_key_counts = sample_counts.filter(
        F.col("count") > threshold * fraction
    ).orderBy(F.desc("count"))
    hot_hashes = [
        hash_value for hash_value, _ in hot_key_counts.take(get_shuffle_partitions(df))
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join on ``join_keys`` that stays parallel under skew.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. That fails when ``right_df`` was
    just grouped by the join keys, or the result is about to be. To avoid this, the join uses a
    derived key: the bitwise complement of an integer key, or else an additional hash of the keys.
    This gives the join its own partitioning, which can be split unless the very next step is
    another such join on the same keys. Spark's size check still decides whether to broadcast
    ``right_df`` instead.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    right_keys = {key: f"_their_{key}" for key in join_keys}
    conditions = {key: F.col(key) == F.col(right_keys[key]) for key in join_keys}
    int_keys = [
        key
        for key in join_keys
        if isinstance(left_df.schema[key].dataType, IntegralType)
    ]
    if int_keys:
        derived_condition = F.bitwise_not(int_keys[0]) == F.bitwise_not(
            right_keys[int_keys[0]]
        )
        del conditions[int_keys[0]]
    else:
        derived_condition = F.xxhash64(*join_keys) == F.xxhash64(*right_keys.values())
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys),
        [derived_condition, *conditions.values()],
        how,
    )
    return joined_df.drop(*right_keys.values())


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: str | Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``join_keys``; unmatched rows get nulls."""
    return join_skewed(df, lookup_df, join_keys, "left")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col`` to mark the rows that match ``keys_df``, which must have no duplicates."""
    joined_df = look_up(df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns)
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str = "copy_no"
) -> DataFrame:
    """Replicate each row ``num_copies`` times, numbered from 1; large counts span several tasks."""
    num_copies = num_copies.cast("bigint")
    chunk_size = get_hot_key_threshold(df)
    single_chunk_df = df.filter(num_copies.between(1, chunk_size)).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk_size)))
    multi_chunk_df = df.filter(num_copies > chunk_size).withColumn(
        "_first", chunk_starts
    )
    chunks = single_chunk_df.union(
        multi_chunk_df.repartition(get_shuffle_partitions(df), *multi_chunk_df.columns)
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (chunk_size - 1), num_copies)
    )
    return chunks.withColumn(index_col, F.explode(copy_indices)).drop("_first")
