"""Tests that each deterministic job matches its reference SQL definition."""

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pytest

from dutybook.cli import discover_jobs
from dutybook.definitions import load_sql_definition
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_tables_equal,
    collect_tuples,
    run_jobs_concurrently,
    run_sql,
    settings,
)

# Jobs with no single correct result, or one not expressible in SQL; other tests cover them.
JOBS_WITHOUT_DEFINITION = {
    "author_lists",
    "book_without_clashes",
    "feedback_themes",
    "homes_served",
    "incremental_agency_load",
    "no_show_risk",
    "reassign_stranded_visits",
    "shift_length_estimate",
    "shift_length_percentiles",
    "stream_booking_without_clashes",
    "visit_demand_forecast",
    "worker_recommendations",
}
# Jobs that read something other than the raw tables.
JOBS_WITH_CUSTOM_INPUT = {"load_visit_files", "sql", "stream_overdue_shifts"}
JOBS_WITH_DEFINITION = [
    name
    for name in discover_jobs()
    if name not in JOBS_WITHOUT_DEFINITION | JOBS_WITH_CUSTOM_INPUT
]
# Jobs that collect a scalar or iterate before returning, or that return rows for empty input.
EAGER_JOBS = {
    "agency_year_end",
    "attendance_monitor",
    "attendance_threshold_sweep",
    "backfill_missing_shifts",
    "book_recurring_visits",
    "duplicate_home_groups",
    "integrity_audit",
    "stream_visit_intake",
}


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_jobs_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_jobs_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_jobs_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_on_sample_tables(sample_runs, sample_dir, name):
    assert_tables_equal(
        sample_runs[name].result(), run_sql(load_sql_definition(name), sample_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_on_edge_case_tables(awkward_runs, awkward_dir, name):
    expected = run_sql(load_sql_definition(name), awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(awkward_runs[name].result(), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_author_lists_are_numbered_and_grouped_by_title(spark, awkward_dir):
    result = discover_jobs()["author_lists"](spark, awkward_dir)
    assert_tables_equal(
        result.drop("row_pos"),
        run_sql(load_sql_definition("post_authors"), awkward_dir),
    )

    rows = collect_tuples(result, "row_pos", "title", "post_id")
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    title_groups = [
        (title, [row[2] for row in group])
        for title, group in groupby(rows, itemgetter(1))
    ]
    assert len(title_groups) == len(dict(title_groups))
    assert title_groups[-1][0] is None
    assert all(post_ids == sorted(post_ids) for _, post_ids in title_groups)


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_DEFINITION | EAGER_JOBS))
def test_job_handles_empty_tables(empty_runs, empty_dir, name):
    result = empty_runs[name].result()
    if name in JOBS_WITHOUT_DEFINITION:
        assert result.num_rows == 0
        assert pa.null() not in result.schema.types
    else:
        assert_tables_equal(result, run_sql(load_sql_definition(name), empty_dir))
