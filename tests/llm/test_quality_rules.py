"""Tests for text statistics and outlier detection using robust covariance."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dutybook.llm import queries
from dutybook.llm.quality_rules import (
    COUNT_COLUMNS,
    filter_by_quality_rules,
    evaluate_quality_rules,
)
from dutybook.llm.robust_covariance import chi2_quantile, fit_groups
from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import collect_multiset, collect_tuples

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS[:5], "base_failed"]


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in repeated_starts for offset in range(5)}
    )
    chars = "".join(words)
    counts = len(words), len(chars), sum(map(chars.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return doc_id, *counts, len(lines) - len(set(lines)), repeated_word_count, failed


def test_chi_squared_quantiles_match_tabulated_values():
    assert chi2_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi2_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_group_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 80], [80, 100]])
    centers = {"a": np.array([0.0, 0]), "b": np.array([500.0, -90])}
    rows = []
    for group, center in centers.items():
        inliers = rng.multivariate_normal(center, covariance, 4000)
        # These outliers are within range on each axis but violate the correlation structure.
        outliers = rng.multivariate_normal(center + [25, -25], covariance, 2000)
        rows += [{"group": group, "point": point} for point in [*inliers, *outliers]]
    rows += [{"group": "ties", "point": [3.0, 4.0]}] * 5

    estimates_df = fit_groups(
        spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2), 2
    )
    estimates = {
        group: (center, np.reshape(precision, (2, 2)))
        for group, center, precision in collect_tuples(estimates_df)
    }
    for group, center in centers.items():
        assert estimates[group][0] == pytest.approx(center, abs=1)
        assert np.linalg.inv(estimates[group][1]) == pytest.approx(covariance, rel=0.15)
    assert estimates["ties"][0] == [3, 4]
    assert estimates["ties"][1] == pytest.approx(np.eye(2))


def test_edge_case_metrics_match_reference(spark):
    at_threshold_text = "a b c d e " * 2 + " ".join(f"w{i}" for i in range(40))
    rows = [
        *make_edge_case_rows(),
        (90, at_threshold_text),
        (91, at_threshold_text[:-4]),
        (92, "x\n\n \nx\nx \nx\n \n#<é>|"),
    ]
    result_df = evaluate_quality_rules(
        create_corpus_df(spark, rows, "kept n_words row origin point counts")
    )
    assert collect_multiset(result_df, *BASE_COLUMNS) == collect_multiset(
        [reference_quality_metrics(*row) for row in rows]
    )
    assert (True, True) not in collect_multiset(result_df, "base_failed", "kept")
    assert result_df.filter("kept IS NULL").isEmpty()


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(2)

    def generate_markup() -> str:
        return generate_prose(rng, 100).replace(" ", "** ")

    valid_rows = [
        (doc_id, generate_prose(rng, 100), "xx", "news") for doc_id in range(60)
    ]
    valid_rows += [(doc_id, generate_markup(), "xx", None) for doc_id in range(60, 100)]
    valid_rows += [
        valid_rows[0],
        (None, generate_prose(rng, 99), "xx", "rare"),
        (100, generate_prose(rng, 99), None, None),
    ]
    invalid_rows = [
        (0, generate_markup(), "xx", "news"),
        (102, generate_prose(rng, 100), "xx", None),
    ]
    invalid_rows += [
        (103, generate_prose(rng, 100).upper(), "yy", "rare"),
        (104, None, "xx", "news"),
    ]
    docs_df = create_corpus_df(spark, valid_rows + invalid_rows, "kept distance row")
    filtered_df = filter_by_quality_rules(docs_df, min_group_docs=30)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df) == collect_multiset(
        [(*row, "extra", "extra", "extra") for row in valid_rows]
    )


def test_drops_only_low_quality_docs_from_sample(
    spark, sample_dir, sample_rows, sample_labels
):
    result = queries.quality_outliers(spark, sample_dir).toArrow()
    assert collect_multiset(result, *BASE_COLUMNS) == collect_multiset(
        [reference_quality_metrics(*row) for row in sample_rows]
    )
    confusion_matrix = Counter(
        (sample_labels[doc_id], kept)
        for doc_id, failed, kept in collect_tuples(
            result, "doc_id", "base_failed", "kept"
        )
        if doc_id in sample_labels and not failed
    )
    assert confusion_matrix[0, False] > 20 and confusion_matrix[0, True] == 0
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(create_corpus_df(spark, [])).isEmpty()
