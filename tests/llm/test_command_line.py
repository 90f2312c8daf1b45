"""Tests for running corpus jobs from the command line."""

import runpy
import sys

from tests.support import create_df, collect_tuples


def test_runs_jobs_by_name(spark, tmp_path, monkeypatch):
    # The license file is synthetic test data.
    rows = [(1, "a/LICENSE", "Released under the MIT License.")]
    docs_df = create_df(spark, "doc_id bigint, path string, text string", rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for job in ("file_licenses", "document_fingerprints"):
        monkeypatch.setattr(
            sys, "argv", ["llm", job, str(tmp_path), "--save", f"{tmp_path}/{job}"]
        )
        runpy.run_module("dutybook.llm", run_name="__main__")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/file_licenses"), "license"
    ) == [("MIT",)]
    assert spark.read.parquet(f"{tmp_path}/document_fingerprints").first().fingerprint
