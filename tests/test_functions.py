"""Tests comparing column expressions with pure-Python reference results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from dutybook.functions import recurrence, text, wallclock
from dutybook.functions.attendance import is_below_threshold, rate_pct
from tests.by_hand import expand_recurrence
from tests.support import create_df, collect_tuples


def test_monthly_dates_match_iterative_addition(spark):
    # The year 2100 has no leap day although it is divisible by four.
    starts = [date(2023, 1, 1), date(2098, 1, 1)]
    days = [
        start + timedelta(days=offset) for start in starts for offset in range(2 * 366)
    ]
    expected = [
        (anchor, step, day)
        for anchor in days
        if anchor.day >= 28
        for step, day in zip(range(1, 51), expand_recurrence(anchor, "mensal"))
    ]
    df = create_df(spark, "anchor date, step int, expected date", expected)
    day = recurrence.add_months_iteratively(F.col("anchor"), F.col("step"))
    assert df.filter(~day.eqNullSafe(F.col("expected"))).collect() == []


def test_count_steps_through_includes_last_day(spark):
    cases = []
    for kind in ("mensal", "quinzenal"):
        for anchor in (date(2024, 1, 31), date(2024, 1, 15), date(2023, 12, 30)):
            dates = [day for _, day in zip(range(40), expand_recurrence(anchor, kind))]
            for offset in range(-70, 470):
                last_day = anchor + timedelta(days=offset)
                cases.append(
                    (kind, anchor, last_day, sum(day <= last_day for day in dates))
                )
    cases += [
        ("mensal", date(2024, 1, 31), None, 0),
        (None, date(2024, 1, 1), date.max, 0),
    ]
    df = create_df(
        spark, "kind string, anchor date, last_day date, expected int", cases
    )
    steps = recurrence.count_steps_through(
        F.col("kind"), F.col("anchor"), F.col("last_day")
    )
    assert df.filter(~steps.eqNullSafe(F.col("expected"))).collect() == []


def test_wall_clock_ignores_session_timezone_dst_gap(spark):
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 10, 4, 30, 0, 1)
    duration = wallclock.micros_between(wallclock.moment(start), wallclock.moment(end))
    round_trip = wallclock.from_micros(wallclock.to_micros(wallclock.moment(start)))
    result = spark.range(1).select(duration.alias("length"), round_trip.alias("again"))
    assert collect_tuples(result) == [(2 * wallclock.HOUR_US + 1, start)]


def test_floor_and_ceiling_before_epoch(spark):
    df = create_df(spark, "value bigint", [(-11,), (-10,), (0,), (11,)])
    value = F.col("value")
    result = df.select(wallclock.floor_to(value, 10), wallclock.ceil_to(value, 10))
    assert collect_tuples(result) == [(-20, -10), (-10, -10), (0, 0), (10, 20)]


def test_weekdays_between_matches_brute_force_count(spark):
    days = [date(2024, 12, 20) + timedelta(days=offset) for offset in range(24)]
    cases = [
        (first, last, sum(first <= day <= last and day.weekday() < 5 for day in days))
        for first in days
        for last in days
        if last >= first - timedelta(days=1)
    ]
    df = create_df(spark, "first date, last date, expected int", cases)
    weekdays = wallclock.weekdays_between(F.col("first"), F.col("last"))
    assert df.filter(weekdays != F.col("expected")).collect() == []


def test_parse_integer_is_strict(spark):
    valid = {" +007 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [
        "",
        " ",
        "+",
        "12B",
        "12.0",
        "1e1",
        "1 2",
        "1\n",
        "\t1",
        "١",
        "2147483648",
        None,
    ]
    df = create_df(spark, "value string", [(value,) for value in [*valid, *invalid]])
    parsed = dict(
        collect_tuples(df.select("value", text.parse_integer(F.col("value"))))
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_tidy_normalizes_only_spaces_and_ascii_case(spark):
    df = create_df(spark, "value string", [("  RUA   É\t1 ",), (None,)])
    assert collect_tuples(df.select(text.tidy("value"))) == [("rua É\t1",), ("",)]


def test_attendance_exactly_at_threshold_passes(spark):
    df = create_df(
        spark, "total_visits bigint, done_visits bigint", [(4, 3), (3, 2), (0, 0)]
    )
    result = df.select(
        rate_pct(), is_below_threshold(75), is_below_threshold(75, min_visits=0)
    )
    assert collect_tuples(result) == [
        (75.0, False, False),
        (200 / 3, True, True),
        (0.0, False, True),
    ]
