"""Tests for sources and sinks: text round trips, resumable outputs and the shared folder."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dutybook.catalog import VISITS
from dutybook.cli import discover_jobs, main
from dutybook.definitions import load_sql_definition
from dutybook.plans.agency import load_visit_files
from dutybook.sources.delimited import read_delimited, write_delimited
from dutybook.sources.keyed import KeyedTable
from dutybook.sources.scratch import Scratch, get_shared_folder
from dutybook.sources.sinks import OutputFolder, publish
from tests.support import (
    add_file,
    assert_tables_equal,
    collect_multiset,
    list_files_recursive,
    create_df,
    collect_tuples,
    run_sql,
    stopping_at,
)

EDGE_CASE_TEXT_STRATEGY = (
    st.text(st.sampled_from('\\NBtnr0 \t\n\r\0",#﻿ é🧹')) | st.text() | st.none()
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY),
        min_size=100,
        max_size=100,
    )
)
@example(
    [
        (text, text)
        for text in (None, "", "NULL", "\\N", "\\\\n", "\\B", " a ", '""', "\r\n")
    ]
)
def test_delimited_files_round_trip_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(first, number, last) for number, (first, last) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("text") / "rows")
    write_delimited(
        create_df(spark, "first string, number int, last string", rows), path
    )
    loaded_df = read_delimited(spark, [path], ["first", "number", "last"])
    assert collect_multiset(
        loaded_df.withColumn("number", F.col("number").cast("int"))
    ) == collect_multiset(rows)


def test_visits_load_by_column_name(spark, awkward, tmp_path):
    rows = [visit[:-1] for visit in awkward["visits"]]
    column_orders = {"forward": VISITS.columns, "backward": VISITS.columns[::-1]}
    for start, (name, columns) in enumerate(column_orders.items()):
        visits_df = create_df(spark, "visits", awkward["visits"][start::2])
        write_delimited(visits_df.select(*columns), f"{tmp_path}/{name}")

    loaded_df = load_visit_files(
        spark, [f"{tmp_path}/{name}" for name in column_orders]
    )
    expected = [
        (*row[:-1], None, True) if abs(row[-1] or 0) >= 10**8 else (*row, False)
        for row in rows
    ]
    assert collect_multiset(loaded_df) == collect_multiset(expected)


@pytest.mark.parametrize("second_file", ["b\ta\n2\t1\n", "a\tb\n1\t2\t3\n"])
def test_read_fails_on_mismatched_header_or_extra_field(spark, tmp_path, second_file):
    # The second file is deliberately corrupted for the test.
    (tmp_path / "1.tsv").write_text("a\tb\n1\t2\n")
    (tmp_path / "2.tsv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, [str(tmp_path)], ["a", "b"]).collect()


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = tmp_path / "table"
    failing_df = spark.range(100).filter("assert_true(id < 99) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        publish(failing_df, str(path))
    assert not path.exists()
    assert publish(spark.range(3), str(path)).count() == 3
    assert publish(spark.range(5), str(path)).count() == 3


def test_output_folder_rejects_different_run_parameters(spark, tmp_path):
    OutputFolder(spark, tmp_path, "job", year=2024)
    OutputFolder(spark, tmp_path, "job", year=2024)
    with pytest.raises(ValueError, match="new folder"):
        OutputFolder(spark, tmp_path, "job", year=2025)


def test_resume_rejects_new_input_files(spark, awkward, tmp_path):
    add_file(tmp_path, "homes", awkward["homes"][:9])
    discover_jobs()["load_homes"](spark, tmp_path, tmp_path / "out")
    add_file(tmp_path, "homes", awkward["homes"][9:])
    with pytest.raises(ValueError, match="new folder"):
        discover_jobs()["load_homes"](spark, tmp_path, tmp_path / "out")


def test_resume_rejects_modified_input_of_equal_size(spark, tmp_path):
    add_file(tmp_path, "homes", [{"home_id": 1, "city": "Lima"}])
    discover_jobs()["load_homes"](spark, tmp_path, tmp_path / "out")
    (file,) = list_files_recursive(tmp_path / "homes.parquet")
    file.write_bytes(file.read_bytes().replace(b"Lima", b"Roma"))
    with pytest.raises(ValueError, match="new folder"):
        discover_jobs()["load_homes"](spark, tmp_path, tmp_path / "out")


@pytest.mark.parametrize(
    ("name", "stops_at"),
    [
        ("timeclock_run", "reports/open_shifts"),
        ("blog_load", "quarantine/authorship"),
        ("blog_account_merge", "addresses"),
        ("agency_run", "removals"),
        ("append_visits", "quarantine"),
        ("book_recurring_visits", "visits/part=booked"),
    ],
)
def test_interrupted_job_resumes_without_rewriting(
    spark, awkward_dir, tmp_path, name, stops_at
):
    with stopping_at(stops_at):
        discover_jobs()[name](spark, awkward_dir, tmp_path)
    files_before_resume = list_files_recursive(tmp_path)

    assert_tables_equal(
        discover_jobs()[name](spark, awkward_dir, tmp_path),
        run_sql(load_sql_definition(name), awkward_dir),
    )
    assert files_before_resume < list_files_recursive(tmp_path)


@pytest.mark.parametrize("name", ["append_visits", "book_recurring_visits"])
def test_new_visits_are_appended_exactly_once(
    spark, awkward, awkward_dir, tmp_path, name
):
    discover_jobs()[name](spark, awkward_dir, tmp_path, copy_stored=False)
    (new_partition,) = tmp_path.glob("visits/part=*")
    assert (
        spark.read.parquet(str(new_partition)).dtypes
        == create_df(spark, "visits", []).dtypes
    )

    result_df = discover_jobs()[name](spark, awkward_dir, tmp_path)
    appended_df = (
        result_df.filter("outcome = 'accepted'")
        if "outcome" in result_df.columns
        else result_df
    )
    stored_ids = collect_multiset([visit[:1] for visit in awkward["visits"]])
    visits_df = spark.read.parquet(f"{tmp_path}/visits")
    assert collect_multiset(visits_df, "visit_id") == stored_ids + collect_multiset(
        appended_df, "visit_id"
    )
    assert visits_df.filter("recorded_at IS NULL").isEmpty()


def test_keyed_table_handles_upserts_compaction_and_replay(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    for batch_id in range(7):
        table.upsert(
            create_df(spark, schema, [(-1, batch_id), (batch_id, 0)]), batch_id
        )
    first_run_files = list_files_recursive(tmp_path)
    assert not (tmp_path / "batches_0_0_in_1").exists()

    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(create_df(spark, schema, [(-1, 99)]), 6)
    assert dict(collect_tuples(table.read())) == dict.fromkeys(range(7), 0) | {-1: 6}
    assert dict(collect_tuples(table.read(before=6))) == dict.fromkeys(range(6), 0) | {
        -1: 5
    }
    assert collect_tuples(
        table.read(matching=create_df(spark, "key int", [(-1,), (9,)]))
    ) == [(-1, 6)]

    for batch_id in range(7, 11):
        table.upsert(
            create_df(spark, schema, [(-1, batch_id), (batch_id, 0)]), batch_id
        )
    assert table.obsolete_paths() and first_run_files < list_files_recursive(tmp_path)


def test_job_cleans_up_staging_files_after_writing_result(spark, awkward_dir, tmp_path):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    files_before = list_files_recursive(shared_dir)
    discover_jobs()["timeclock_run"](spark, awkward_dir, tmp_path / "run")
    main(["number_shifts", awkward_dir, "--save", f"{tmp_path}/numbered"])
    assert list_files_recursive(shared_dir) == files_before


def test_scratch_removes_only_its_own_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    entries_before = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - entries_before) == 1
    assert set(shared_dir.iterdir()) == entries_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

    cluster_session.conf.get.return_value = "hdfs:///shared"
    get_shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
