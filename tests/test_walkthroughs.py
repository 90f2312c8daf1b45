"""Small end-to-end scenarios for each system, with manually computed expected results.

All names, emails, passcodes and tax ids are made up for the tests.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from dutybook.functions.wallclock import HOUR_US
from dutybook.operators.agency import attendance
from dutybook.operators.blog import reports
from dutybook.operators.timeclock import shifts
from dutybook.plans import agency, blog, routines, timeclock
from tests.support import collect_multiset, create_df, collect_tuples, write_tables

NOW = datetime(2024, 6, 3, 18)


def test_timeclock_pipeline_end_to_end(spark, tmp_path):
    tables = {
        "roster": [
            (employee_id, "employee", "Sam", "pw", None) for employee_id in range(1, 6)
        ],
        "shifts": [
            (hours, employee_id, NOW - timedelta(hours=hours), None)
            for hours, employee_id in enumerate([1, 3, 5], 1)
        ],
    }
    output_dir = tmp_path / "out"
    totals_df = timeclock.timeclock_run(
        spark, write_tables(tmp_path, tables), output_dir, NOW
    )

    assert collect_multiset(
        totals_df, "employee_id", "added_shifts", "open_shifts"
    ) == collect_multiset([(1, 0, 1), (2, 1, 0), (3, 0, 1), (4, 1, 0), (5, 0, 1)])
    ranking_df = spark.read.parquet(f"{output_dir}/reports/hours_ranking")
    assert collect_tuples(ranking_df, "employee_id", "worked_us") == [
        (2, 8 * HOUR_US),
        (4, 8 * HOUR_US),
    ]
    assert collect_multiset(
        timeclock.hours_worked_ranking(spark, output_dir)
    ) == collect_multiset(ranking_df)
    open_shifts_df = spark.read.parquet(f"{output_dir}/reports/open_shifts")
    assert collect_tuples(open_shifts_df, "employee_id") == [(5,), (3,), (1,)]

    employees_df = spark.read.parquet(f"{output_dir}/employees")
    backfilled_df = spark.read.parquet(f"{output_dir}/backfilled_shifts")
    assert shifts.backfill_missing_shifts(employees_df, backfilled_df, NOW).count() == 5


@pytest.fixture(scope="module")
def blog_dir(tmp_path_factory):
    names = ["Rui", "Ines", "Lia", "Abel", "Teo"]
    titles = ["Índices", "dados", "Modelos", "Árvores", "Bancos"]
    tables = {
        "people": [
            (
                person_id,
                name,
                f"pw{person_id}",
                "AL"[person_id % 2],
                f"{name}@x.example",
            )
            for person_id, name in enumerate(names, 1)
        ],
        "posts": [
            (post_id, None, title, "", True, ["published_at"])
            for post_id, title in enumerate(titles, 1)
        ],
        "addresses": [
            (1, 1, "Sul", "Rua A", "1", "100", 1),
            (2, 3, None, None, None, None, 1),
            (3, 1, "Sul", None, "2", "200", 1),
        ],
        "authorship": [(2, 1), (4, 1), (2, 3), (4, 4), (2, 5), (1, 2), (3, 5)],
        "login_attempts": [
            (1, NOW, "Rui@x.example", "pw1"),
            (2, NOW, "Ines@x.example", "pw2"),
            (3, NOW, "Rui@x.example", "pw2"),
            (4, NOW, "rui@x.example", "pw1"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("blog"), tables)


def test_blog_pipeline_end_to_end(spark, blog_dir, tmp_path):
    blog.blog_run(spark, blog_dir, tmp_path, NOW)
    report_dfs = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("reports/*")
    }

    assert dict(collect_tuples(report_dfs["directory"], "person_id", "details")) == {
        1: "Sul, Rua A, 1, 100; Sul, , 2, 200",
        2: reports.AUTHOR_LABEL,
        3: ", , , ",
        4: reports.AUTHOR_LABEL,
        5: reports.NO_ADDRESS_LABEL,
    }
    assert collect_tuples(
        report_dfs["author_counts"], "published_on", "author_count"
    ) == [("03/06/2024", count) for count in (2, 0, 1, 1, 1)]
    expected_in_title_order = [
        (4, "Abel"),
        (5, "Ines"),
        (2, None),
        (1, "Ines, Abel"),
        (3, "Ines"),
    ]
    assert (
        collect_tuples(report_dfs["author_lists"], "post_id", "authors")
        == expected_in_title_order
    )
    assert collect_multiset(report_dfs["logins"]) == collect_multiset(
        [(1, 1, "Rui", "L"), (2, 2, "Ines", "A")]
    )

    output_dfs = [
        *report_dfs.values(),
        spark.read.parquet(f"{tmp_path}/quarantine/people"),
    ]
    assert not [
        column for df in output_dfs for column in df.columns if "passcode" in column
    ]


def test_blog_routines_and_reports_are_queryable_in_sql(spark, blog_dir):
    routines.register_all(spark, blog_dir)
    routines.register_reports(spark, blog_dir)

    def run_query(statement: str) -> list[tuple]:
        return collect_tuples(spark.sql(statement))

    assert run_query("SELECT is_reader(1), is_reader(2), is_reader(99)") == [
        (True, False, False)
    ]
    assert run_query("SELECT is_shared_post(1), is_shared_post(99)") == [(True, None)]
    assert run_query("SELECT count(*) FROM authorship WHERE is_reader(person_id)") == [
        (2,)
    ]
    assert run_query("SELECT * FROM log_in('Ines@x.example', 'pw2')") == [
        (2, "Ines", "A")
    ]
    assert run_query("SELECT * FROM log_in('Ines@x.example', 'pw1')") == []
    assert run_query("SELECT title FROM author_lists WHERE row_pos = 1") == [
        ("Árvores",)
    ]
    assert run_query("SELECT attendance_rate(99, 2024)") == [(0.0,)]


def make_february_visits() -> list[tuple]:
    """Return 16 visit rows for February 2024, with visits 3 and 9 marked as missed."""
    worker_ids = [1, 2, 3, 1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 1, 2, 3]
    return [
        (
            visit_id,
            worker_id,
            (visit_id - 1) % 8 + 1,
            date(2024, 2, visit_id),
            visit_id not in (3, 9),
            "",
            Decimal(90),
            NOW,
        )
        for visit_id, worker_id in enumerate(worker_ids, 1)
    ]


def test_agency_rejections_cascade_to_child_tables(spark, tmp_path):
    worker_tax_ids = "12123456"
    owner_tax_ids = "456678901"
    roster = [
        (worker_id, "worker", "W", None, tax_id)
        for worker_id, tax_id in enumerate(worker_tax_ids, 1)
    ]
    roster += [
        (owner_id, "owner", "O", None, tax_id)
        for owner_id, tax_id in enumerate(owner_tax_ids, 101)
    ]
    homes = [
        (home_id, 100 + owner_offset, "Lima", "Sul", "Rua A", "", "1", "media")
        for home_id, owner_offset in enumerate([1, 2, 3, 1, 2, 3, 4, 5], 1)
    ]
    tables = {"roster": roster, "homes": homes, "visits": make_february_visits()}
    output_dir = tmp_path / "out"
    agency.agency_run(spark, write_tables(tmp_path, tables), output_dir)

    def read_ids(table: str) -> list[int]:
        return sorted(
            row[0]
            for row in collect_tuples(spark.read.parquet(f"{output_dir}/{table}"))
        )

    assert read_ids("quarantine/workers") == [3, 4]
    assert read_ids("quarantine/owners") == [104]
    assert read_ids("quarantine/homes") == [7]
    assert read_ids("visits") == [1, 2, 4, 5, 8, 9, 10, 13, 14]
    assert read_ids("removals") == [1]
    assert read_ids("remaining_workers") == [2, 5, 6, 7, 8]
    assert (
        dict(spark.read.parquet(f"{output_dir}/visits").dtypes)["paid"]
        == "decimal(10,2)"
    )
    assert dict(spark.read.parquet(f"{output_dir}/homes").dtypes)["house_no"] == "int"


def test_early_missed_visit_triggers_breach_even_if_annual_rate_meets_threshold(spark):
    visits_df = create_df(spark, "visits", make_february_visits())
    workers_df = visits_df.select("worker_id").distinct()

    def get_rates(year: int) -> dict[int, float]:
        rates_df = attendance.attendance_rate(workers_df, visits_df, year)
        return dict(collect_tuples(rates_df, "worker_id", "rate_pct"))

    assert get_rates(2024) == {1: 75, 2: 100, 3: 75, 4: 100, 5: 100}
    assert set(get_rates(2023).values()) == {0}
    breaches_df = attendance.attendance_breaches(visits_df, 2024).drop("visit_date")
    assert collect_multiset(breaches_df) == collect_multiset(
        [(3, 3, 1, 0), (1, 9, 3, 2)]
    )

    insert_batch_df = visits_df.selectExpr("*", "visit_id AS change_id", "'I' AS op")
    assert attendance.workers_to_purge(
        visits_df.limit(0), insert_batch_df, 2024
    ).isEmpty()


def test_year_without_visits_triggers_breach_and_purge_only_if_min_visits_is_zero(
    spark,
):
    visits_df = create_df(spark, "visits", make_february_visits()[:1])
    assert attendance.attendance_breaches(visits_df, 2025).isEmpty()
    breaches_df = attendance.attendance_breaches(visits_df, 2025, min_visits=0)
    assert collect_tuples(breaches_df, "worker_id", "total_visits") == [(1, 0)]

    updates_df = visits_df.selectExpr("*", "visit_id AS change_id", "'U' AS op")
    assert attendance.workers_to_purge(visits_df, updates_df, 2025).isEmpty()
    assert (
        attendance.workers_to_purge(visits_df, updates_df, 2025, min_visits=0).count()
        == 1
    )
