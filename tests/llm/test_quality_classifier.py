"""Tests for the NBSVM solver and for the quality classifier on held-out documents."""

import random
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from dutybook.llm import nbsvm, queries
from dutybook.llm.nbsvm import Example, LinearModel
from dutybook.llm.quality_classifier import (
    filter_by_quality_score,
    quality_scores,
    train,
)
from tests.llm.corpus import create_corpus_df, make_edge_case_rows, generate_prose
from tests.support import arrow_table, collect_multiset, create_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def make_labelled_rows(seed: int) -> list[tuple]:
    """Generate rows with prose for odd IDs and synthetic low-quality text for even IDs."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:4]} " * 50,
    ]
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(120)]
    return [
        (doc_id, text if doc_id % 2 else corruptions[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]


def test_log_count_ratios_match_manual_calculation():
    examples = [
        Example(np.array(indices), np.ones(len(indices)))
        for indices in ([0, 1], [0], [1, 2])
    ]
    ratios = nbsvm.log_count_ratios(examples, np.array([True, True, False]))
    assert ratios[:4] == pytest.approx(
        np.log([(3 / 6) / (1 / 5), 5 / 6, 5 / 12, 1]), abs=1e-6
    )


def test_solver_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(nbsvm, "MAX_EPOCHS", 2000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [2, -1, 0] + 0.5 + rng.normal(size=80))
    examples = [Example(np.arange(3), point) for point in points]
    weights, bias = nbsvm.dual_coordinate_descent(examples, signs)

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(0, 1 - signs * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    min_perturbed_objective = min(
        map(objective, solution + rng.normal(0, 0.1, (2000, 4)))
    )
    assert objective(solution) < min_perturbed_objective + 0.02


def test_filters_unseen_low_quality_docs_and_scores_edge_cases(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (3, None),
        (5, 7),
    ]
    model = train(
        create_corpus_df(spark, make_labelled_rows(1) * 2),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    unseen_df = create_corpus_df(spark, make_labelled_rows(2), "score label content")
    filtered_df = filter_by_quality_score(unseen_df, model)
    assert filtered_df.dtypes == unseen_df.dtypes
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        [(doc_id,) for doc_id in range(1, 120, 2)]
    )

    scores = collect_tuples(
        quality_scores(create_corpus_df(spark, make_edge_case_rows(), "score"), model)
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scores)


def test_training_sample_respects_example_and_byte_limits(spark):
    docs_df = create_corpus_df(
        spark,
        [(doc_id, f"text {doc_id:05}") for doc_id in range(50)] + [(50, "long " * 100)],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(51)]
    )
    with patch.object(LinearModel, "fit") as mock_fit:
        train(docs_df, labels_df, max_examples=20)
        train(docs_df, labels_df, max_bytes=75)
    assert [len(call.args[0]) for call in mock_fit.call_args_list] == [20, 7]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = create_corpus_df(spark, [(1, "a"), (2, None)])
    model = train(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert [
        actual for _, actual in collect_tuples(quality_scores(docs_df, model))
    ] == pytest.approx([score] * 2)


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_labels, tmp_path
):
    result = queries.quality_predictions(spark, sample_dir).toArrow()
    held_out = dict(collect_tuples(result, "doc_id", "held_out"))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out in held_out.items()
    )
    predictions = dict(collect_tuples(result, "doc_id", "predicted"))
    for expected_label in (0, 1):
        test_ids = [
            doc_id
            for doc_id, label in sample_labels.items()
            if held_out[doc_id] and label == expected_label
        ]
        assert (
            np.mean([predictions[doc_id] == expected_label for doc_id in test_ids])
            > 0.95
        )

    flipped_labels = [
        (doc_id, label ^ held_out[doc_id]) for doc_id, label in sample_labels.items()
    ]
    pq.write_table(
        arrow_table("doc_id bigint, quality int", flipped_labels),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_multiset(
        queries.quality_predictions(spark, str(tmp_path))
    ) == collect_multiset(result)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_corpus_df(spark, [])
    assert quality_scores(
        docs_df, train(docs_df, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
    ).isEmpty()
