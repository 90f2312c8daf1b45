"""Tests for the physical plans that most affect performance on large tables."""

import re

import pytest

from dutybook.cli import discover_jobs
from dutybook.definitions import load_sql_definition
from dutybook.operators.agency import billing
from tests.support import assert_tables_equal, get_physical_plan, run_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_scan_pushes_down_year_filter_and_prunes_columns(spark, awkward_dir):
    plan = get_physical_plan(discover_jobs()["attendance_rate"](spark, awkward_dir))
    assert "GreaterThanOrEqual(visit_date,2024-01-01)" in plan
    assert "LessThanOrEqual(visit_date,2024-12-31)" in plan
    assert "ReadSchema: struct<worker_id:bigint,visit_date:date,done:boolean>" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("check_not_null", 0),
        ("check_type_bounds", 0),
        ("schedule_until", 1),
        ("attendance_rate", 2),
        ("attendance_by_year", 2),
        ("rolling_attendance", 2),
        ("revenue_rollup", 4),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, awkward_dir, name, shuffles):
    plan = get_physical_plan(discover_jobs()[name](spark, awkward_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    assert not re.search("ReadSchema: .*(body|feedback)", plan)


def test_price_list_is_broadcast_only_when_small(spark, awkward_dir, monkeypatch):
    assert "BroadcastExchange" in get_physical_plan(
        discover_jobs()["visit_list_price"](spark, awkward_dir)
    )
    monkeypatch.setattr(billing, "BROADCAST_PRICE_ROWS", 10)
    shuffled_df = discover_jobs()["visit_list_price"](spark, awkward_dir)
    assert "BroadcastExchange" not in get_physical_plan(shuffled_df)
    assert_tables_equal(
        shuffled_df, run_sql(load_sql_definition("visit_list_price"), awkward_dir)
    )
