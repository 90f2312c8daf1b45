"""Filter out documents whose text statistics are outliers for their language and source."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.llm.batches import make_text_udf
from dutybook.llm.robust_covariance import chi2_quantile, fit_groups, squared_distance
from dutybook.llm.words import TokenizedTexts, mix64
from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
# The fraction of documents within the distance threshold, assuming normally distributed features.
INLIER_CONFIDENCE_LEVEL = 0.9999
# Smaller groups fall back to their language's estimate, or the corpus's if that is also too small.
MIN_GROUP_DOCS = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_NUM_FEATURES = 5


def evaluate_quality_rules(
    docs: DataFrame,
    confidence: float = INLIER_CONFIDENCE_LEVEL,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` per row.

    A document fails the base rules if it is null or empty, has fewer than 10 words, or has over 20%
    of its words in repeated 5-grams. The rest are used to fit a minimum covariance determinant
    estimate per ``lang`` and ``source``, and are kept if their squared Mahalanobis ``distance`` is
    within the chi-squared quantile at ``confidence``. A null language or source is treated as an
    ordinary value, and duplicate rows are each counted and get the same result.
    Long texts are not truncated, other columns are ignored, and empty input yields no rows.
    """
    counts_df = stage(_with_text_counts(docs, F.col("doc_id")))
    flagged = _flag_inliers(
        counts_df, _fit_origin_estimates(counts_df, min_group_docs), confidence
    )
    return flagged.select(
        F.col("row").alias("doc_id"), *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )


def filter_by_quality_rules(
    docs: DataFrame,
    confidence: float = INLIER_CONFIDENCE_LEVEL,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Keep the rows that pass ``evaluate_quality_rules``, with exactly their original columns.

    The texts are read twice to avoid shuffling them in a join with the results.
    """
    estimates = _fit_origin_estimates(
        stage(_with_text_counts(docs, F.col("doc_id"))), min_group_docs
    )
    return (
        _flag_inliers(_with_text_counts(docs, F.struct("*")), estimates, confidence)
        .filter("kept")
        .select("row.*")
    )


def _with_text_counts(docs: DataFrame, row: Column) -> DataFrame:
    """Select ``row``, the text counts, the origin and language keys, and ``base_failed``."""
    counts_udf = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    counts_df = docs.select(
        row.alias("row"),
        F.to_json(F.array(lang, source)).alias("origin"),
        F.to_json(F.array(lang)).alias("language"),
        counts_udf(F.col("text")).alias("counts"),
    ).select("row", "origin", "language", "counts.*")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    return counts_df.withColumn("base_failed", base_failed)


def _feature_vector() -> Column:
    """Build the features, transformed to reduce skew and scaled by their minimum relevant spread.

    Ratios use the arcsine square root transform. Their denominators are smoothed so that a single
    line or symbol can't make a short text an outlier.
    """

    def arcsine_ratio(numerator: str, denominator: str, smoothing: int) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / (F.col(denominator) + smoothing)))

    return F.array(
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)) / 0.12,
        arcsine_ratio("n_symbols", "word_chars", 50) / 0.03,
        arcsine_ratio("n_capitals", "word_chars", 50) / 0.08,
        arcsine_ratio("n_dup_lines", "n_lines", 5) / 0.13,
        arcsine_ratio("n_repeat_words", "n_words", 10) / 0.15,
    )


def _fit_origin_estimates(counts_df: DataFrame, min_group_docs: int) -> DataFrame:
    """Return the robust estimate for each ``origin`` with a document that passes the base rules."""
    passed = counts_df.filter("NOT base_failed")
    origin_counts = passed.groupBy("origin", "language").agg(
        F.count("*").alias("of_origin")
    )
    language_counts = origin_counts.groupBy("language").agg(
        F.sum("of_origin").alias("of_language")
    )
    corpus_key = F.lit("[]")
    group_key = (
        F.when(F.col("of_origin") >= min_group_docs, F.col("origin"))
        .when(F.col("of_language") >= min_group_docs, F.col("language"))
        .otherwise(corpus_key)
    )
    group_sizes = join_skewed(origin_counts, language_counts, "language")
    origin_groups = stage(group_sizes.select("origin", group_key.alias("group")))

    candidate_groups = F.explode(F.array("origin", "language", corpus_key)).alias(
        "group"
    )
    points = join_skewed(
        passed.select(candidate_groups, _feature_vector().alias("point")),
        origin_groups.select("group").distinct(),
        "group",
        "left_semi",
    )
    return stage(
        join_skewed(origin_groups, fit_groups(stage(points), _NUM_FEATURES), "group")
    )


def _flag_inliers(
    counts_df: DataFrame, estimates: DataFrame, confidence: float
) -> DataFrame:
    joined = look_up(
        counts_df.withColumn("point", _feature_vector()), estimates, "origin"
    )
    distance = F.when(~F.col("base_failed"), squared_distance(_NUM_FEATURES))
    is_inlier = F.coalesce(
        F.col("distance") <= chi2_quantile(confidence, _NUM_FEATURES), F.lit(False)
    )
    return joined.withColumn("distance", distance).withColumn("kept", is_inlier)


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy()[words.codes])

    n_lines, n_distinct_lines = np.array(
        [_count_lines(text) for text in texts.cast(pa.binary())]
    ).T
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.totals(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_capitals": sum_per_text(
            pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_lines(text: pa.BinaryScalar) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    lines = [line for line in text.as_py().split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    starts, ngrams = words.ngrams(words.codes.astype(np.uint64), REPEAT_WINDOW)
    keys = mix64(ngrams) ^ words.owners[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
