"""Skew-aware group operations that would otherwise run in a single task per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.operators.numbering import SLICE_ID, sort_into_slices
from dutybook.operators.skew import find_hot_keys, join_skewed, get_shuffle_partitions

# Approximate number of members per salt bucket (tile) when generating pairs within a group.
TILE_MEMBERS = 500


def concat_ordered(
    df: DataFrame,
    key: str,
    order_by: str,
    text: str,
    separator: str,
    sized_like: DataFrame,
) -> DataFrame:
    """Concatenate the non-null ``text`` values for each non-null ``key``, sorted by ``order_by``.

    A hot key's values are sorted and concatenated per slice, so its final task only combines a few
    partial results. The output string is a single value and must fit within Spark's 2 GB limit.
    ``sized_like`` is a cheap-to-scan table used to detect hot keys.
    """
    non_null_rows = df.select(key, order_by, text).dropna(subset=[key, text])

    def concat_sorted(sort_col: str) -> Column:
        sorted_values = F.sort_array(F.collect_list(F.struct(sort_col, text)))
        return F.array_join(sorted_values[text], separator).alias(text)

    is_hot = find_hot_keys(sized_like, key)
    if is_hot is None:
        return non_null_rows.groupBy(key).agg(concat_sorted(order_by))
    non_hot_results = (
        non_null_rows.filter(~is_hot).groupBy(key).agg(concat_sorted(order_by))
    )
    hot_slices = sort_into_slices(non_null_rows.filter(is_hot), [key, order_by])
    partial_results = hot_slices.groupBy(key, SLICE_ID).agg(concat_sorted(order_by))
    return non_hot_results.unionByName(
        partial_results.groupBy(key).agg(concat_sorted(SLICE_ID))
    )


def pair_with_group_members(
    df: DataFrame, members: DataFrame, group: str, member_col: str
) -> DataFrame:
    """Pair each row with every other member of its ``group``, added as ``fellow``.

    Use only when the pairs themselves are required. Both inputs must have ``group_size``. Large
    groups are salted into buckets to spread the join across tasks.
    """
    num_buckets = F.ceil(F.col("group_size") / TILE_MEMBERS)
    replicated = df.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_members = members.select(
        group,
        F.pmod(F.xxhash64(member_col), num_buckets).alias("_tile"),
        F.col(member_col).alias("fellow"),
    )
    repartitioned = replicated.repartition(get_shuffle_partitions(df), group, "_tile")
    pairs = repartitioned.join(salted_members, [group, "_tile"])
    return pairs.filter(F.col(member_col) != F.col("fellow")).drop("_tile")


def with_group_size(df: DataFrame, *group: str) -> DataFrame:
    """Add ``group_size``, the number of rows with the same non-null ``group`` key."""
    return join_skewed(
        df, df.groupBy(*group).agg(F.count("*").alias("group_size")), group
    )


def find_duplicate_values(
    df: DataFrame, value_cols: list[str], id_col: str
) -> DataFrame:
    """Return rows whose non-null combination of ``value_cols`` occurs more than once.

    Adds each duplicate group's lowest id as ``first_row_id`` and its row count as ``holders``.
    """
    non_null_rows = df.dropna(subset=value_cols)
    groups = non_null_rows.groupBy(*value_cols).agg(
        F.min(id_col).alias("first_row_id"), F.count("*").alias("holders")
    )
    return join_skewed(non_null_rows, groups.filter("holders > 1"), value_cols)
