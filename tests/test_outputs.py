"""Tests for the tables that jobs write in addition to their returned result."""

import json
from collections import Counter

import pytest

from dutybook.cli import discover_jobs
from dutybook.definitions import load_sql_definition
from tests.support import collect_multiset, collect_tuples, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda name: discover_jobs()[name](spark, awkward_dir, tmp_path)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda table: spark.read.parquet(f"{tmp_path}/{table}")


def test_rejected_batch_writes_no_rows(run, stored, awkward):
    batch_results = collect_tuples(run("append_addresses"), "batch_id", "appended_rows")
    accepted_batches = {
        batch_id for batch_id, appended_count in batch_results if appended_count
    }
    expected = [
        address[:-1]
        for address in awkward["addresses"]
        if address[-1] in accepted_batches
    ]
    assert expected
    assert collect_multiset(stored("addresses")) == collect_multiset(expected)
    for batch_id, rule in collect_tuples(
        stored("statements"), "batch_id", "broken_rule"
    ):
        assert (rule is None) == (batch_id in accepted_batches)


def test_add_passcode_digest_preserves_other_columns(run, stored, awkward):
    run("add_passcode_digest")
    assert collect_multiset(stored("people").drop("passcode_md5")) == collect_multiset(
        awkward["people"]
    )


def test_purge_removes_only_reported_workers(run, stored, awkward):
    run("purge_low_attendance")
    removed = dict(collect_tuples(stored("removed_workers"), "worker_id", "rate_pct"))
    assert max(removed.values()) < 75
    assert collect_multiset(stored("roster")) == collect_multiset(
        [row for row in awkward["roster"] if row[0] not in removed]
    )


def test_delete_does_not_orphan_visits(run, stored, awkward):
    outcomes = collect_tuples(run("delete_unreliable_workers"), "worker_id", "outcome")
    deleted_ids = {worker_id for worker_id, outcome in outcomes if outcome == "deleted"}
    assert deleted_ids and deleted_ids.isdisjoint(
        visit[1] for visit in awkward["visits"]
    )
    assert collect_multiset(stored("roster")) == collect_multiset(
        [row for row in awkward["roster"] if row[0] not in deleted_ids]
    )


def test_each_rejected_request_is_reported_once(run, stored, awkward_dir):
    run("schedule_count")
    invalid_requests = collect_tuples(
        run_sql(load_sql_definition("check_period"), awkward_dir)
    )
    expected = [request for request in invalid_requests if request[1] == "count"]
    assert collect_multiset(
        stored("refused_requests"), "request_id", "plan_kind", "recurrence"
    ) == collect_multiset(expected)


def test_audit_writes_every_violation_with_source_table_and_row_id(run, stored):
    summary = Counter(
        dict(collect_tuples(run("integrity_audit"), "check_name", "violations"))
    )
    violations_df = stored("violations")
    assert (
        Counter(name for (name,) in collect_tuples(violations_df, "check_name"))
        == summary
    )

    violation = violations_df.filter("check_name = 'check_address_owner'").first()
    assert violation.source_table == "addresses"
    assert json.loads(violation.details)["address_id"] == violation.row_id
