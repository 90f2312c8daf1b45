"""Tests for jobs that consume the output of other jobs. All names and tax IDs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dutybook.cli import discover_jobs
from dutybook.definitions import load_sql_definition
from dutybook.sources.raw import RAW_SCHEMAS, RawTables
from tests import by_hand
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    counting_scans,
    create_df,
    collect_tuples,
    run_sql,
    stopping_at,
    write_tables,
)

DAY = date(2024, 5, 1)
FIRST = datetime(2024, 4, 1)
SECOND = datetime(2024, 12, 5)
HOME_VALUES = ("Lima", "Sul", "Rua A", None, "1", "media")
INPUT_TABLES = [
    prefix + table
    for prefix in ("", "later_")
    for table in ("roster", "homes", "visits")
]


def make_visit(
    visit_id: int, worker_id: int = 1, home_id: int = 1, done: bool = True
) -> tuple:
    return visit_id, worker_id, home_id, DAY, done, "fine", Decimal(80)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, source: str, target: str):
        return discover_jobs()[name](
            spark, f"{tmp_path}/{source}", f"{tmp_path}/{target}"
        )

    return run_job


def test_chained_jobs_read_upstream_output(spark, tmp_path, run):
    tables = {
        "roster": [(1, "worker", "Ada", None, "1"), (2, "worker", None, None, "2")],
        "homes": [(1, 3, *HOME_VALUES)],
        "visits": [
            (*make_visit(1), FIRST),
            (*make_visit(2), FIRST),
            (*make_visit(3, worker_id=2), FIRST),
        ],
        "visit_changes": [
            (1, SECOND, "U", *make_visit(2, done=False)),
            (2, SECOND, "I", *make_visit(7)),
        ],
        "schedule_requests": [
            (i, SECOND, "count", i, 1, "mensal", None, 1) for i in (1, 2)
        ],
    }
    tables["roster"] += [
        (3, "owner", "Bo", None, "1"),
        (4, "employee", "Cy", "pw", None),
    ]
    write_tables(tmp_path / "raw", tables)
    run("agency_load", "raw", "loaded")
    run("merge_visit_changes", "loaded", "merged")
    run("book_recurring_visits", "merged", "booked")

    final_tables = RawTables(spark, tmp_path / "booked")
    assert all(
        final_tables[table].dtypes == create_df(spark, table, []).dtypes
        for table in RAW_SCHEMAS
    )
    assert collect_multiset(final_tables["roster"], "member_id") == collect_multiset(
        [(1,), (3,), (4,)]
    )
    assert collect_multiset(
        final_tables["visits"], "visit_id", "done", "recorded_at"
    ) == collect_multiset(
        [(1, True, FIRST), (2, False, FIRST), (7, True, SECOND), (8, False, SECOND)]
    )
    assert collect_tuples(
        discover_jobs()["attendance_rate"](spark, final_tables.folder), "rate_pct"
    ) == [(200 / 3,)]
    with pytest.raises(ValueError, match="is the input"):
        run("merge_visit_changes", "raw", "raw")


def test_second_append_does_not_copy_existing_rows(
    spark, awkward, awkward_dir, tmp_path, run
):
    outcomes_df = discover_jobs()["append_visits"](
        spark, awkward_dir, tmp_path / "first"
    )
    booked_count = run("book_recurring_visits", "first", "second").count()
    assert spark.read.parquet(f"{tmp_path}/second/visits").count() == booked_count > 0
    expected = (
        len(awkward["visits"])
        + outcomes_df.filter("outcome = 'accepted'").count()
        + booked_count
    )
    assert RawTables(spark, tmp_path / "second")["visits"].count() == expected


def test_quarantined_child_is_readmitted_when_parent_arrives(spark, tmp_path, run):
    later_workers = [
        (1, "7"),
        (5, "7"),
        (6, "7"),
        (6, "8"),
        (6, "9"),
        (8, "9"),
        (9, "1 "),
    ]
    tables = {
        "roster": [(1, "worker", "Ada", None, "1"), (2, "owner", None, None, "2")],
        "homes": [(1, 2, *HOME_VALUES)],
        "visits": [(*make_visit(1), FIRST), (*make_visit(2, home_id=9), FIRST)],
        "later_roster": [(0, 2, "owner", "Bo", None, "2")]
        + [
            (i, worker_id, "worker", "Cy", None, tax_id)
            for i, (worker_id, tax_id) in enumerate(later_workers, 1)
        ],
        "later_visits": [
            (1, *make_visit(1), SECOND),
            (2, *make_visit(1, worker_id=5), SECOND),
        ],
    }
    write_tables(tmp_path / "raw", tables)
    outcomes = sorted(collect_tuples(run("incremental_agency_load", "raw", "out")))
    assert [outcome for _, _, outcome in outcomes] == [
        "readmitted",
        *["accepted", "repeated_key"] * 4,
        *["repeated_key", "accepted"],
        *["accepted", "bad_value"],
        *["readmitted", "no_parent"],
    ]
    visits_df = RawTables(spark, tmp_path / "out")["visits"]
    assert collect_multiset(visits_df) == collect_multiset(
        [(*make_visit(1), FIRST), (*make_visit(1, worker_id=5), SECOND)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/visits")
    violations = dict(collect_tuples(quarantined_df, "visit_id", "broken_rule"))
    assert violations == {1: "repeated_key", 2: "unknown_home"}


def test_incremental_load_scans_existing_visits_once(spark, tmp_path, run):
    tables = {
        "roster": [(1, "worker", "Ada", None, "1"), (2, "owner", "Bo", None, "2")],
        "homes": [(1, 2, *HOME_VALUES)],
        "visits": [(*make_visit(1), FIRST)],
        "later_visits": [
            (i, *make_visit(visit_id), SECOND)
            for i, visit_id in enumerate([1, 2, 2, None])
        ],
    }
    write_tables(tmp_path / "raw", tables)
    with counting_scans(spark) as scan_counts:
        outcomes_df = run("incremental_agency_load", "raw", "out")
    assert scan_counts[tmp_path / "out/visits/part=stored"] == 1
    assert collect_multiset(
        outcomes_df.filter("source_table = 'later_visits'"), "row_id", "outcome"
    ) == collect_multiset(
        [(0, "repeated_key"), (1, "accepted"), (2, "repeated_key"), (3, "bad_value")]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_restarted_incremental_load_matches_row_by_row_inserts(
    spark, tables, request, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    with stopping_at("quarantine/homes"):
        discover_jobs()["incremental_agency_load"](spark, data_dir, tmp_path)
    outcomes = collect_tuples(
        discover_jobs()["incremental_agency_load"](spark, data_dir, tmp_path)
    )
    input_rows = {
        table: collect_tuples(run_sql(f"FROM {table}", data_dir))
        for table in INPUT_TABLES
    }
    assert collect_multiset(outcomes) == collect_multiset(
        by_hand.simulate_incremental_load(input_rows)
    )

    for table in ("homes", "visits"):
        table_outcomes = [
            outcome for source, _, outcome in outcomes if source.endswith(table)
        ]
        loaded_count = table_outcomes.count("accepted") + table_outcomes.count(
            "readmitted"
        )
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == loaded_count
        assert (
            spark.read.parquet(f"{tmp_path}/quarantine/{table}").count()
            == len(table_outcomes) - loaded_count
        )


def test_restarted_year_end_stores_each_visit_exactly_once(
    spark, awkward_dir, tmp_path
):
    with stopping_at("visits/part=booked"):
        discover_jobs()["agency_year_end"](spark, awkward_dir, tmp_path)
    totals = discover_jobs()["agency_year_end"](spark, awkward_dir, tmp_path).toArrow()
    assert_tables_equal(
        totals, run_sql(load_sql_definition("agency_year_end"), awkward_dir)
    )

    visits_df = spark.read.parquet(f"{tmp_path}/booked/visits")
    id_counts = collect_multiset(visits_df, "visit_id")
    expected = sum(map(sum, collect_tuples(totals, "merged_visits", "booked_visits")))
    assert len(id_counts) == id_counts.total() == expected
    assert visits_df.filter("recorded_at IS NULL").isEmpty()
    remaining = [
        (worker_id,)
        for worker_id, removed in collect_tuples(totals, "worker_id", "removed")
        if not removed
    ]
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/purged/workers"), "worker_id"
    ) == collect_multiset(remaining)


@pytest.mark.parametrize(("loaded_id", "first_free_id"), [(4, 51), (60, 61)])
def test_year_end_counts_merged_visits_once(
    spark, tmp_path, run, loaded_id, first_free_id
):
    prior_year_visit = (loaded_id, 3, 1, date(2023, 5, 1), False, None, Decimal(0))
    loaded = [
        make_visit(1),
        make_visit(1),
        make_visit(1, worker_id=2, done=False),
        make_visit(2),
        prior_year_visit,
    ]
    rejected = [make_visit(None), make_visit(50, worker_id=None)]
    tables = {
        "roster": [
            (worker_id, "worker", "Ada", None, str(worker_id))
            for worker_id in (1, 2, 3, 4, 4, None)
        ]
        + [(9, "owner", "Bo", None, "9")],
        "homes": [(1, 9, *HOME_VALUES), (99, None, *HOME_VALUES)],
        "visits": [(*row, FIRST) for row in loaded + rejected],
        "visit_changes": [(1, SECOND, "D", *make_visit(2))] * 2,
        "schedule_requests": [
            (i, SECOND, "count", i, 1, "mensal", None, 1) for i in (1, 2)
        ],
    }
    write_tables(tmp_path / "raw", tables)
    with counting_scans(spark) as scan_counts:
        totals = run("agency_year_end", "raw", "out").collect()
    assert sorted(totals) == [
        (1, 2, 1, 1, 1, False, 1),
        (2, 1, 1, 1, 0, True, 0),
        (3, 1, 1, 0, 0, False, 0),
        (4, 0, 0, 0, 0, False, 0),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/purged/removals")) == [
        (2, "Ada", 1, 0, 0.0)
    ]
    booked_df = spark.read.parquet(f"{tmp_path}/out/booked/visits/part=booked")
    assert collect_tuples(booked_df, "visit_id") == [(first_free_id,)]
    # The load scans the foreign keys, then the full rows; merged visits are counted and copied.
    assert (
        scan_counts[tmp_path / "raw/visits.parquet"]
        == scan_counts[tmp_path / "out/merged/visits"]
        == 2
    )


def test_second_account_merge_keeps_all_rows(spark, awkward_dir, tmp_path, run):
    first_counts = collect_multiset(
        discover_jobs()["blog_account_merge"](spark, awkward_dir, tmp_path / "once"),
        "outcome",
    )
    assert collect_multiset(run("blog_account_merge", "once", "twice"), "outcome") == {
        ("kept",): first_counts["kept",] + first_counts["moved",]
    }
    merged_df = spark.read.parquet(f"{tmp_path}/once/survivors")
    for table in ("people", "addresses", "authorship"):
        assert (
            RawTables(spark, tmp_path / "once")[table]
            .join(merged_df, "person_id")
            .isEmpty()
        )
    assert (
        spark.read.parquet(f"{tmp_path}/once/quarantine/*").count()
        == first_counts["refused",]
        > 0
    )
