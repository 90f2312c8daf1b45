"""Fuzzy matching within edit distance two, with enough edges for exact connected components.

Candidates are bucketed by block and length band. Small buckets are compared pairwise, while large
ones are matched by pattern to avoid a self-join. A *pattern* is a deletion variant (a text with up
to two characters deleted) plus two gaps, each a wildcard for zero or one character. Two texts are
within two edits if and only if they share a pattern, so linking each text to the lowest id for
each of its patterns yields the same components, with work linear in the number of texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.operators.grouping import find_duplicate_values
from dutybook.operators.skew import get_shuffle_partitions
from dutybook.sources.scratch import stage

MAX_EDITS = 2
# Up to this bucket size, pairwise comparison is cheaper than generating patterns.
FEW_TEXTS = 500


def find_fuzzy_matches(
    texts: DataFrame, pairwise_threshold: int = FEW_TEXTS
) -> DataFrame:
    """Return id pairs that connect all similar texts, given distinct ``id, block, text`` rows."""
    candidates = find_duplicate_values(texts, ["block"], "id")
    length = F.length("text")
    bitmask_df = candidates.select(
        F.col("first_row_id").alias("block"),
        "id",
        "text",
        _char_bitmask(F.col("text")).alias("letters"),
    )
    banded_df = bitmask_df.withColumn(
        "band", F.explode(F.sequence(length - MAX_EDITS, length))
    )
    bucketed_df = stage(find_duplicate_values(banded_df, ["block", "band"], "id"))
    edges = _match_pairwise(bucketed_df.filter(F.col("holders") <= pairwise_threshold))
    large_bucket_df = bucketed_df.filter(F.col("holders") > pairwise_threshold).select(
        "id", "block", "text"
    )
    if large_bucket_df.isEmpty():
        return edges
    return edges.union(_match_by_pattern(large_bucket_df.distinct()))


def _match_pairwise(texts: DataFrame) -> DataFrame:
    """Compare each pair of texts once, in the band that starts at the shorter text's length."""
    left_df = texts.select("block", "band", "id", "text", "letters")
    right_df = left_df.toDF("block", "band", "other_id", "other", "other_letters")
    pairs = left_df.filter("length(text) = band").join(right_df, ["block", "band"])
    unique_pairs = pairs.filter("id < other_id OR length(other) > band")
    # Cheap prefilter before Levenshtein: an edit adds at most one character and removes at most one.
    passes_prefilter = (
        F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters")))
        <= 2 * MAX_EDITS
    )
    is_match = F.when(passes_prefilter, F.levenshtein("text", "other", MAX_EDITS) >= 0)
    return unique_pairs.filter(is_match).select("id", "other_id")


def _char_bitmask(text: Column) -> Column:
    """Hash the set of characters in ``text`` into a 64-bit mask."""
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        F.split(text, ""),
        one - one,
        lambda mask, char: mask.bitwiseOR(
            F.call_function("shiftleft", one, F.hash(char))
        ),
    )


def _match_by_pattern(texts: DataFrame) -> DataFrame:
    """Link each text to the lowest id that matches each of its patterns.

    Most deletion variants belong to a single text and are dropped before patterns are generated.
    The number of texts that can share a variant is bounded by its length and the alphabet, not by
    the block size.
    """
    variant_cols = ["key", "block", "remainder"]
    variant_window = Window.partitionBy(*variant_cols)
    is_shared = F.min("id").over(variant_window) < F.max("id").over(variant_window)
    patterns = (
        _generate_deletion_variants(texts)
        .withColumn("is_shared", is_shared)
        .filter("is_shared")
    )

    # Each deletion fixes the position of one gap. An unused gap can take any position.
    all_positions = F.sequence(F.lit(0), F.length("remainder"))
    for gap_col in ("gap", "other_gap"):
        positions = F.when(F.isnull(gap_col), all_positions).otherwise(F.array(gap_col))
        patterns = patterns.withColumn(gap_col, F.explode(positions))
    sorted_gaps = F.least("gap", "other_gap"), F.greatest("gap", "other_gap")
    return patterns.select(
        "id", F.min("id").over(Window.partitionBy(*variant_cols, *sorted_gaps))
    )


def _generate_deletion_variants(texts: DataFrame) -> DataFrame:
    """Generate each text's variants with up to two characters deleted, and the deleted positions."""

    def delete_char(text_col: str, position_col: str) -> Column:
        shortened = F.overlay(text_col, F.lit(""), F.col(position_col) + 1, F.lit(1))
        return F.coalesce(shortened, text_col)

    def explode_deletion_positions(start: Column, text_col: str) -> Column:
        positions = F.when(
            start < F.length(text_col), F.sequence(start, F.length(text_col) - 1)
        )
        return F.explode_outer(F.concat(F.array(F.lit(None)), positions))

    return (
        texts.repartition(get_shuffle_partitions(texts), "id")
        .withColumn("gap", explode_deletion_positions(F.lit(0), "text"))
        .withColumn("shorter", delete_char("text", "gap"))
        .withColumn("other_gap", explode_deletion_positions(F.col("gap"), "shorter"))
        .withColumn("remainder", delete_char("shorter", "other_gap"))
        .withColumn("key", F.xxhash64("block", "remainder"))
    )
