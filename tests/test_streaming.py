"""Tests that streaming results are unaffected by batching, arrival order, duplicates or crashes."""

import random
from datetime import date, datetime, timedelta
from statistics import median
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from dutybook.cli import discover_jobs
from dutybook.definitions import load_sql_definition
from dutybook.session import STATE_STORE_SETTING
from dutybook.sources import keyed
from dutybook.sources.raw import BATCH_BYTES_SETTING, RawTables
from dutybook.sources.sinks import OutputFolder
from dutybook.streaming.attendance import AttendanceMonitor
from dutybook.streaming.bookings import (
    stream_booking_calendar,
    stream_booking_without_clashes,
)
from dutybook.streaming.job import StreamJob
from dutybook.streaming.logins import stream_failed_login_bursts
from dutybook.streaming.timeclock import (
    OverdueShifts,
    WeeklyHours,
    stream_overdue_shifts,
)
from dutybook.streaming.visits import VisitIntake
from tests.by_hand import decide_on_arrival
from tests.support import (
    add_file,
    assert_tables_equal,
    collect_multiset,
    list_files_recursive,
    collect_tuples,
    run_sql,
    settings,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    "attendance_monitor": "visit_changes",
    "stream_booking_calendar": "schedule_requests",
    "stream_failed_login_bursts": "login_attempts",
    "stream_hours_worked": "shifts",
    "stream_login_check": "login_attempts",
    "stream_visit_intake": "visits",
    "stream_visit_upsert": "visit_changes",
}
NOON = datetime(2024, 3, 9, 12)


def crash_before_commit(run_stream) -> None:
    """Run a stream and inject a failure after a batch writes its outputs but before it commits."""
    original_handler = StreamJob._hand_over

    def process_then_crash(*args):
        original_handler(*args)
        raise OSError("lost the machine")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "_hand_over", process_then_crash)
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            run_stream()


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_incremental_runs_match_sql_definition_after_crash(
    spark, awkward, tmp_path, name
):
    source_table = SOURCE_TABLE_BY_JOB[name]
    data_dir = write_tables(
        tmp_path / "in", awkward | {source_table: awkward[source_table][0::3]}
    )

    def run_stream():
        return discover_jobs()[name](spark, data_dir, tmp_path / "out")

    assert_tables_equal(run_stream(), run_sql(load_sql_definition(name), data_dir))
    add_file(data_dir, source_table, awkward[source_table][1::3])
    crash_before_commit(run_stream)
    add_file(data_dir, source_table, awkward[source_table][2::3])
    assert_tables_equal(run_stream(), run_sql(load_sql_definition(name), data_dir))


def test_running_monitor_alerts_on_upserts_but_not_deletes(spark, tmp_path):
    day = date(2024, 5, 1)
    stored_visits = [
        (visit_id, 1, 1, day, visit_id != 4, None, None, NOON)
        for visit_id in (1, 2, 3, 4)
    ]
    raw = RawTables(spark, write_tables(tmp_path / "in", {"visits": stored_visits}))
    monitor = AttendanceMonitor(
        OutputFolder(spark, tmp_path / "out", "test"), raw["visits"], 2024
    )
    query = monitor.start(raw.stream("visit_changes"), every="100 milliseconds")

    def apply_change_and_get_rates(
        change_id: int, op: str, visit_id: int, worker_id: int | None
    ) -> dict:
        change = (change_id, NOON, op, visit_id, worker_id, 1, day, True, None, None)
        add_file(raw.folder, "visit_changes", [change])
        query.processAllAvailable()
        return dict(collect_tuples(monitor.result(), "worker_id", "rate_pct"))

    try:
        assert apply_change_and_get_rates(5, "D", 1, None) == {1: 200 / 3}
        assert apply_change_and_get_rates(6, "U", 2, 2) == {1: 50, 2: 100}
        assert monitor.alerts().isEmpty()
        assert apply_change_and_get_rates(7, "U", 2, 1) == {1: 200 / 3}
        assert collect_tuples(
            monitor.alerts(), "worker_id", "total_visits", "done_visits"
        ) == [(1, 3, 2)]
        assert apply_change_and_get_rates(4, "U", 1, 2) == {1: 200 / 3}
    finally:
        query.stop()


def test_late_failed_login_merges_two_sessions_into_one_burst(spark, tmp_path):
    def make_failed_logins(*minutes: int) -> list[tuple]:
        # The email and passcode are made up for the test.
        return [
            (minute, NOON + timedelta(minutes=minute), "a@x.example", "guess")
            for minute in minutes
        ]

    data_dir = write_tables(
        tmp_path / "in", {"login_attempts": make_failed_logins(0, 1, 2, 12, 13, 23)}
    )
    assert stream_failed_login_bursts(spark, data_dir, tmp_path / "out").isEmpty()
    add_file(data_dir, "login_attempts", make_failed_logins(7, 13))
    assert collect_tuples(
        stream_failed_login_bursts(spark, data_dir, tmp_path / "out")
    ) == [("a@x.example", NOON, NOON + timedelta(minutes=13), 6)]
    upserted_df = spark.read.parquet(f"{tmp_path}/out/bursts/batches_1_1_in_1")
    assert collect_multiset(upserted_df, "failures") == collect_multiset([(6,), (0,)])


def test_small_batches_have_bounded_read_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    rng, day = random.Random(1), date(2024, 5, 1)
    visit_ids = rng.sample(range(10**12), 150_000)
    stored_visits = [
        (visit_id, visit_id % 50, 1, day, visit_id % 3 > 0, None, None, NOON)
        for visit_id in visit_ids
    ]
    data_dir = write_tables(tmp_path / "in", {"visits": stored_visits})
    for change_id in range(41):
        change = (
            change_id,
            NOON,
            rng.choice("UUD"),
            rng.choice(visit_ids[:30]),
            7,
            1,
            day,
            True,
        )
        add_file(data_dir, "visit_changes", [(*change, None, None)])

    def get_size_bytes(*folders) -> int:
        return sum(
            file.stat().st_size
            for folder in folders
            for file in list_files_recursive(folder)
        )

    bytes_read = []
    bytes_written = []
    original_read_parts = keyed.read_parts
    original_publish = keyed.publish

    def measure_read(session, paths, schema):
        bytes_read.append(get_size_bytes(*paths))
        return original_read_parts(session, paths, schema)

    def measure_publish(df, path, *partition_by):
        original_publish(df, path, *partition_by)
        bytes_written.append(get_size_bytes(path))

    monkeypatch.setattr(keyed, "read_parts", measure_read)
    monkeypatch.setattr(keyed, "publish", measure_publish)
    small_batch_conf = {BATCH_BYTES_SETTING: "1", keyed.BUCKET_BYTES_SETTING: "50000"}
    with settings(spark, small_batch_conf | {"spark.sql.shuffle.partitions": "1"}):
        rates_df = discover_jobs()["attendance_monitor"](
            spark, data_dir, tmp_path / "out"
        )
    assert_tables_equal(
        rates_df, run_sql(load_sql_definition("attendance_monitor"), data_dir)
    )

    # The full ledger is written twice (initial load and bucketing), and no batch does a full scan.
    table_bytes = max(bytes_written)
    assert len(list(tmp_path.glob("out/alerts/part=*"))) == 41
    assert sum(bytes_written) < 2.5 * table_bytes
    assert (
        sum(size > table_bytes / 10 for size in bytes_read) <= 2
        and median(bytes_read) < table_bytes / 20
    )
    assert get_size_bytes(tmp_path / "out/ledger") < 1.1 * table_bytes
    assert len(list(tmp_path.glob("out/ledger/*"))) < 12


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_requests_are_booked_in_arrival_order_after_crash(
    spark, request, tables, tmp_path
):
    fixture_dir = request.getfixturevalue(tables)
    live_requests, visits = (
        collect_tuples(run_sql(f"FROM {table}", fixture_dir))
        for table in ("live_requests", "visits")
    )
    data_dir = write_tables(tmp_path / "in", {"visits": visits})

    def add_requests(*batch_numbers: int) -> None:
        add_file(
            data_dir,
            "live_requests",
            [row for row in live_requests[::-1] if row[1] in batch_numbers],
        )

    def run_stream():
        return stream_booking_without_clashes(spark, data_dir, tmp_path / "out")

    add_requests(1)
    run_stream()
    add_requests(2)
    crash_before_commit(run_stream)
    add_requests(*range(3, 10))
    expected = decide_on_arrival(live_requests, visits)
    assert collect_multiset(run_stream()) == collect_multiset(expected)
    booked_counts = collect_multiset(
        spark.read.parquet(f"{tmp_path}/out/booked_visits"), "request_id"
    )
    assert booked_counts == {
        (request_id,): count
        for request_id, _, count, outcome in expected
        if outcome == "booked"
    }


def test_invalid_request_is_quarantined_once(spark, tmp_path):
    invalid_request = (1, NOON, "count", 1, 1, "semanal", None, 3)
    data_dir = write_tables(tmp_path / "in", {})
    for _ in range(2):
        add_file(data_dir, "schedule_requests", [invalid_request, invalid_request])
        assert stream_booking_calendar(spark, data_dir, tmp_path / "out").isEmpty()
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "request_id"
    ) == [(1,)]


@pytest.mark.parametrize("leader", ["in_punches", "out_punches"])
def test_overdue_shifts_are_detected_when_either_stream_lags(spark, tmp_path, leader):
    rng = random.Random(leader)
    max_shift_duration = timedelta(hours=16)
    until = NOON + timedelta(hours=100)

    def make_punches() -> list[tuple]:
        timestamps = [NOON + timedelta(hours=2 * rng.randrange(60)) for _ in range(90)]
        rows = [
            (rng.randrange(8), rng.randrange(2), timestamp) for timestamp in timestamps
        ]
        return sorted(
            rows + rows[:30] + [(None, None, until)], key=lambda punch: punch[2]
        )

    punches_by_source = {"in_punches": make_punches(), "out_punches": make_punches()}
    expected = {
        in_punch
        for in_punch in punches_by_source["in_punches"]
        if in_punch[2] + max_shift_duration < until
        and not any(
            out_punch[:2] == in_punch[:2]
            and in_punch[2] <= out_punch[2] <= in_punch[2] + max_shift_duration
            for out_punch in punches_by_source["out_punches"]
        )
    }

    def add_batch(batch_index: int) -> None:
        for source_table, rows in punches_by_source.items():
            offsets = (0, 70, 121, 121) if source_table == leader else (0, 0, 45, 121)
            add_file(
                tmp_path,
                source_table,
                rows[offsets[batch_index] : offsets[batch_index + 1]],
            )

    def run_stream():
        return stream_overdue_shifts(spark, tmp_path, tmp_path / "out", until=until)

    add_batch(0)
    assert run_stream().isEmpty()
    add_batch(1)
    crash_before_commit(run_stream)
    assert set() < set(collect_tuples(run_stream())) < expected
    add_batch(2)
    assert collect_multiset(run_stream()) == collect_multiset(list(expected))


def test_late_punches_are_reported_without_affecting_alerts(spark, tmp_path):
    def hours_after_noon(hours: int) -> datetime:
        return NOON + timedelta(hours=hours)

    raw = RawTables(spark, tmp_path)
    job = OverdueShifts(OutputFolder(spark, tmp_path / "out", "test"))
    batches = [
        (
            [(1, 1, hours_after_noon(0)), (None, None, hours_after_noon(50))],
            [(2, 1, hours_after_noon(9)), (None, None, hours_after_noon(50))],
        ),
        (
            [
                (2, 1, hours_after_noon(1)),
                (3, 1, hours_after_noon(50)),
                (None, None, hours_after_noon(99)),
            ],
            [(1, 1, hours_after_noon(8)), (4, 1, hours_after_noon(99))],
        ),
    ]
    for in_punches, out_punches in batches:
        add_file(tmp_path, "in_punches", in_punches)
        add_file(tmp_path, "out_punches", out_punches)
        alerts_df = job.run(raw.stream("in_punches"), raw.stream("out_punches"))
    assert collect_multiset(alerts_df) == collect_multiset(
        [(1, 1, hours_after_noon(0)), (3, 1, hours_after_noon(50))]
    )
    assert collect_multiset(job.late_punches()) == collect_multiset(
        [(2, 1, True, hours_after_noon(1)), (1, 1, False, hours_after_noon(8))]
    )


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    add_file(tmp_path, "shifts", [(1, 1, NOON, None)])
    with settings(spark, {STATE_STORE_SETTING: ""}):
        spark.conf.unset(STATE_STORE_SETTING)
        job = WeeklyHours(OutputFolder(spark, tmp_path / "out", "test"))
        query = job.start(RawTables(spark, tmp_path).stream("shifts"))
        query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_most_duplicates_are_dropped_before_stateful_deduplication(spark, tmp_path):
    add_file(tmp_path, "shifts", [(1, 1, NOON, None)] * 50_000)
    job = WeeklyHours(OutputFolder(spark, tmp_path / "out", "test"))
    query = job.start(RawTables(spark, tmp_path).stream("shifts"))
    query.awaitTermination()

    assert collect_tuples(job.result(), "open_shifts") == [(1,)]
    state_operators = {
        operator.operatorName: operator
        for operator in query.lastProgress.stateOperators
    }
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 50


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RawTables(spark, tmp_path).stream("visits")


def test_intake_prunes_buckets_in_parent_table_lookups(spark, tmp_path, monkeypatch):
    indexed_foreign_keys = enumerate([(1, 2), (-1, 2), (1, -2), (None, 2)])
    visits = [
        (visit_id, *foreign_keys, NOON.date(), True, None, 10, NOON)
        for visit_id, foreign_keys in indexed_foreign_keys
    ]
    raw = RawTables(spark, write_tables(tmp_path / "in", {"visits": visits}))
    workers_df, homes_df = (
        spark.range(20_000).toDF(name) for name in ("worker_id", "home_id")
    )
    monkeypatch.setattr(
        keyed, "read_parts", read_parts_spy := Mock(wraps=keyed.read_parts)
    )
    with settings(spark, {keyed.BUCKET_BYTES_SETTING: "8000"}):
        job = VisitIntake(
            OutputFolder(spark, tmp_path / "out", "intake"), workers_df, homes_df
        )
        outcome_counts = dict(
            collect_tuples(job.run(raw.stream("visits")), "outcome", "visit_count")
        )
    assert outcome_counts == {
        "accepted": 1,
        "unknown_worker": 1,
        "unknown_home": 1,
        "not_null": 1,
    }
    for lookup_call in read_parts_spy.call_args_list[-2:]:
        _, scanned_paths, _ = lookup_call.args
        assert 0 < len(scanned_paths) <= 3 and all(
            "/bucket=" in path for path in scanned_paths
        )
