"""Tests for booking and staffing, checked against sequential reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice
from unittest.mock import patch

import pytest

from dutybook.defaults import TODAY
from dutybook.operators.agency import scheduling, staffing
from dutybook.operators.spec import RuleViolation
from dutybook.plans import scheduling as jobs
from dutybook.sources.raw import RawTables
from tests.by_hand import expand_recurrence, first_come_first_served
from tests.support import (
    collect_multiset,
    create_df,
    collect_tuples,
    run_sql,
    write_tables,
)


def make_request(
    request_id: int,
    requested_at: datetime,
    recurrence: str | None,
    until=None,
    count=None,
) -> tuple:
    return (
        request_id,
        requested_at,
        "until" if until else "count",
        1,
        1,
        recurrence,
        until,
        count,
    )


def test_end_date_is_inclusive_and_month_end_clamp_persists(spark):
    rows = [
        make_request(1, datetime(2024, 1, 1), "quinzenal", until=date(2024, 1, 29)),
        make_request(2, datetime(2024, 1, 1), "quinzenal", until=date(2024, 1, 14)),
        make_request(3, datetime(2024, 1, 31, 23), "mensal", count=3),
    ]
    requests_df = create_df(spark, "schedule_requests", rows)
    assert collect_multiset(
        scheduling.schedule_until(requests_df), "visit_date"
    ) == collect_multiset([(date(2024, 1, 15),), (date(2024, 1, 29),)])
    assert collect_multiset(
        scheduling.schedule_count(requests_df), "visit_date"
    ) == collect_multiset([(date(2024, month, 29),) for month in (2, 3, 4)])


@pytest.mark.parametrize("recurrence", ["semanal", None])
def test_unknown_recurrence_fails_in_raise_mode_even_with_zero_count(spark, recurrence):
    rows = [make_request(1, datetime(2024, 1, 1), recurrence, count=0)]
    requests_df = create_df(spark, "schedule_requests", rows)
    assert scheduling.schedule_count(requests_df).isEmpty()
    with pytest.raises(RuleViolation, match="request 1"):
        scheduling.schedule_count(requests_df, on_error="raise")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_bookings_match_sequential_reference(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    requests = collect_tuples(run_sql("FROM schedule_requests", data_dir))
    expected = first_come_first_served(
        requests, collect_tuples(run_sql("FROM visits", data_dir))
    )
    assert collect_multiset(
        jobs.book_without_clashes(spark, data_dir, tmp_path)
    ) == collect_multiset(expected)

    worker_day_counts = collect_multiset(
        spark.read.parquet(f"{tmp_path}/booked_visits"), "worker_id", "visit_date"
    )
    assert set(worker_day_counts.values()) == {1}
    assert len(worker_day_counts) == sum(
        count for _, count, outcome in expected if outcome == "booked"
    )


def test_bookings_match_reference_with_requests_skewed_to_one_worker(spark):
    rng = random.Random(5)
    rows = [
        make_request(
            request_id,
            datetime(2024, 1, 20) + timedelta(days=rng.randrange(70)),
            rng.choice(["mensal", "quinzenal"]),
            count=rng.randint(1, 6),
        )
        for request_id in range(3_000)
    ]
    requests_df = create_df(spark, "schedule_requests", rows)
    empty_visits_df = create_df(spark, "visits", [])
    decisions_df = scheduling.decide_without_clashes(requests_df, empty_visits_df)
    expected = first_come_first_served(rows, [])
    assert collect_multiset(
        decisions_df, "request_id", "date_count", "outcome"
    ) == collect_multiset(expected)


def test_open_ended_requests_for_one_worker_match_reference(spark):
    days = [datetime(2024, 1, 1) + timedelta(days=offset) for offset in range(366)]
    schedules = [
        (day, recurrence) for day in days for recurrence in ("mensal", "quinzenal")
    ]
    random.Random(3).shuffle(schedules)
    visits = [(1, 1, 1, date(2060, 3, 5), True, None, None, days[0])]

    def make_requests(until: date) -> list[tuple]:
        return [
            make_request(request_id, *schedule, until=until)
            for request_id, schedule in enumerate(schedules)
        ]

    open_ended_df = create_df(spark, "schedule_requests", make_requests(date.max))
    decisions_df = scheduling.decide_without_clashes(
        open_ended_df, create_df(spark, "visits", visits)
    )
    expected = first_come_first_served(make_requests(date(2110, 1, 1)), visits)
    assert collect_multiset(decisions_df, "request_id", "outcome") == collect_multiset(
        [(request_id, outcome) for request_id, _, outcome in expected]
    )
    assert min(collect_tuples(decisions_df, "date_count")) > (95_000,)


def test_monthly_series_intersects_every_fortnightly_series_within_overlap_bound():
    # The calendar repeats every 400 years, and month-end clamping stabilizes after 24 months.
    fortnight_offsets = [
        day.toordinal() % 14
        for day in islice(expand_recurrence(date(2000, 1, 1), "mensal"), 5000)
    ]
    window_months = scheduling.SERIES_OVERLAP_MONTHS - 26
    assert all(
        len(set(fortnight_offsets[start : start + window_months])) == 14
        for start in range(4800)
    )


def assert_maximal_matching(result: list[tuple], data_dir: str) -> None:
    """Assert the result lists exactly the stranded visits, in a maximal matching to candidates."""
    workers = {
        row[0]
        for row in collect_tuples(run_sql("FROM roster", data_dir))
        if row[1] == "worker"
    }
    homes = collect_tuples(run_sql("FROM homes", data_dir))
    area_by_home = {home[0]: home[2:4] for home in homes if None not in home[2:4]}
    visits = [visit[:5] for visit in collect_tuples(run_sql("FROM visits", data_dir))]

    outcomes_by_worker = defaultdict(list)
    workers_by_area = defaultdict(set)
    busy_workers_by_day = defaultdict(set)
    for _, worker, home, day, done in visits:
        busy_workers_by_day[day].add(worker)
        if worker in workers and day and day.year == TODAY.year:
            outcomes_by_worker[worker].append(bool(done))
        if done and home in area_by_home:
            workers_by_area[area_by_home[home]].add(worker)
    passing_workers = {
        worker
        for worker, done in outcomes_by_worker.items()
        if 4 * sum(done) >= 3 * len(done)
    }
    candidates = {
        (visit, day, worker): (
            workers_by_area[area_by_home.get(home)] & passing_workers
        )
        - busy_workers_by_day[day]
        for visit, worker, home, day, _ in visits
        if day and day > TODAY and worker in outcomes_by_worker.keys() - passing_workers
    }

    assert sorted(row[:3] for row in result) == sorted(candidates)
    assignment_counts = Counter(
        (new_worker, day) for _, day, _, new_worker in result if new_worker is not None
    )
    assert set(assignment_counts.values()) == {1}
    for visit, day, old_worker, new_worker in result:
        if new_worker is None:
            assert all(
                (worker, day) in assignment_counts
                for worker in candidates[visit, day, old_worker]
            )
        else:
            assert new_worker in candidates[visit, day, old_worker]


def test_reassignment_on_sample_tables(spark, sample_dir):
    assert_maximal_matching(
        collect_tuples(jobs.reassign_stranded_visits(spark, sample_dir)), sample_dir
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reassignment_when_districts_compete_for_scarce_workers(spark, tmp_path):
    rng = random.Random(2)
    days = [TODAY + timedelta(days=offset) for offset in (1, 2, 3)]
    districts = ["Sul", "Sul", "Sul", "Norte", "Leste", "", None]
    homes = [
        {"home_id": home_id, "city": "Lima", "district": name}
        for home_id, name in enumerate(districts)
    ]
    failing_workers = [100, 101]
    passing_workers = range(1, 25)
    rows = [
        (worker, rng.randrange(8), TODAY, True)
        for worker in [*passing_workers, 999, None] * 4
    ]
    rows += [(worker, 0, days[0], None) for worker in passing_workers[:20]]
    rows += [
        (rng.choice(failing_workers), rng.choice([*range(8), None]), day, False)
        for day, count in zip(days, (6, 24, 70), strict=True)
        for _ in range(count)
    ]
    tables = {
        "roster": [
            (worker, "worker", None, None, None)
            for worker in [*failing_workers, *passing_workers]
        ],
        "homes": homes,
        "visits": [
            (visit_id, *row, None, None, datetime(2024, 1, 1))
            for visit_id, row in enumerate(rows)
        ],
    }
    raw = RawTables(spark, write_tables(tmp_path, tables))
    result_df = staffing.reassign_stranded_visits(
        raw["visits"], raw.members("worker"), raw["homes"], TODAY, depth=1
    )
    assert_maximal_matching(collect_tuples(result_df), raw.folder)


def test_reassignment_converges_quickly_when_districts_share_candidates(
    spark, tmp_path
):
    districts = range(30)
    tomorrow = TODAY + timedelta(days=1)
    rows = [
        (worker, district_id, TODAY, True)
        for district_id in districts
        for worker in range(1, 41 + district_id)
    ]
    rows += [(worker, None, tomorrow, True) for worker in range(41, 71)]
    rows += [(0, district_id, tomorrow, False) for district_id in districts]
    tables = {
        "roster": [(worker, "worker", None, None, None) for worker in range(71)],
        "homes": [
            {"home_id": district_id, "city": "Lima", "district": str(district_id)}
            for district_id in districts
        ],
        "visits": [
            (visit_id, *row, None, None, datetime(2024, 1, 1))
            for visit_id, row in enumerate(rows)
        ],
    }
    raw = RawTables(spark, write_tables(tmp_path, tables))
    with patch.object(staffing, "_agree", wraps=staffing._agree) as matching_pass_spy:
        result_df = staffing.reassign_stranded_visits(
            raw["visits"], raw.members("worker"), raw["homes"], TODAY, depth=64
        )
    assert_maximal_matching(collect_tuples(result_df), raw.folder)
    assert matching_pass_spy.call_count <= 4
