"""End-to-end tests for the five-stage corpus pipeline."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dutybook.llm.queries import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    compute_crc,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import (
    arrow_table,
    collect_multiset,
    list_files_recursive,
    collect_tuples,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(spark, data_dir, rows, labels) -> str:
    docs_df = create_corpus_df(spark, rows, "kept score row").withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    extra_columns = {
        "crawl.notes": F.expr("map('a', 1)"),
        "seen at": F.expr("timestamp'2024-01-01'"),
    }
    docs_df.withColumns(extra_columns).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        arrow_table("doc_id bigint, quality int", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/out/{name}")


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path, stored, bpe_ids):
    rng = random.Random(1)
    clean = {doc_id: generate_prose(rng, 150) for doc_id in range(80)}
    # The spam is synthetic and has normal text statistics.
    spam = {
        doc_id: generate_prose(rng, 150).replace("n ", "! ")
        for doc_id in range(100, 120)
    }
    texts = {
        doc_id: text + "\nShare this page" * (doc_id % 4 == 0)
        for doc_id, text in clean.items()
    } | spam
    texts |= {
        90: clean[1],
        91: f"{clean[2]} appended",
        92: clean[3].replace(" ", "## "),
    }
    rows = [
        *texts.items(),
        (5, clean[5]),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, None),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *spam]]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    packed_df = corpus_pipeline.run(spark, data_dir, tmp_path / "out")
    ids_per_stage = [
        {doc_id for (doc_id,) in collect_tuples(stored(name), "doc_id")}
        for name in STAGE_NAMES
    ]
    ids_with_duplicates = {*clean, 90, 91}
    assert ids_per_stage == [
        ids_with_duplicates | set(spam),
        ids_with_duplicates,
        ids_with_duplicates,
        set(clean),
        set(clean),
    ]
    assert all(
        stored(name).dtypes == read_documents(spark, data_dir).dtypes
        for name in STAGE_NAMES[:-1]
    )
    expected = [(doc_id, text, len(text)) for doc_id, text in clean.items()]
    assert collect_multiset(
        stored("jaccard_join"), "doc_id", "text", "n_chars"
    ) == collect_multiset(expected)
    checksums = [
        (doc_id, compute_crc([*bpe_ids(text), 0])) for doc_id, text in clean.items()
    ]
    assert collect_multiset(packed_df, "doc_id", "ids_crc32") == collect_multiset(
        checksums
    )

    files_before_rerun = list_files_recursive(tmp_path)
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir, tmp_path / "out")
    ) == collect_multiset(packed_df)
    assert list_files_recursive(tmp_path) == files_before_rerun


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("quality_classifier", 0),
        ("line_dedup", 0),
        ("jaccard_join", 1),
        ("best_fit_packing", 0),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_cases(spark, tmp_path, name, lost):
    data_dir = write_corpus(
        spark,
        tmp_path,
        make_edge_case_rows(),
        [(doc_id, 1) for doc_id in range(9)] + [(9, None)],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_documents(spark, data_dir), data_dir
    )
    per_doc_df = result_df.filter("piece = 0") if name == STAGE_NAMES[-1] else result_df
    assert per_doc_df.toArrow().num_rows == len(make_edge_case_rows()) - lost


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
