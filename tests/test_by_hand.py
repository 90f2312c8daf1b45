"""Compare jobs on edge-case tables with pure-Python references that are independent of the SQL."""

from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise, product
from types import SimpleNamespace

import pytest

from dutybook.defaults import TODAY, YEAR
from tests.by_hand import simulate_incremental_load
from tests.support import arrow_table, collect_multiset, run_jobs_concurrently

MICROSECOND = timedelta(microseconds=1)


def group_rows(rows, *key_columns: str) -> dict:
    """Group rows by ``key_columns``, skipping rows with a null in any key column."""
    groups = defaultdict(list)
    for row in rows:
        if None not in (key := tuple(getattr(row, column) for column in key_columns)):
            groups[key if len(key_columns) > 1 else key[0]].append(row)
    return groups


def filter_visits_in_year(visits) -> list:
    return [
        visit for visit in visits if visit.visit_date and visit.visit_date.year == YEAR
    ]


def members(raw, kind: str) -> set[int]:
    return {row.member_id for row in raw.roster if row.member_kind == kind}


def get_reader_ids(raw) -> set[int]:
    return {row.person_id for row in raw.people if (row.kind or "").rstrip(" ") == "L"}


def replay_changes(raw):
    """Apply deduplicated changes in order.

    Yields each change, whether its visit already existed, and all visits after the change.
    """
    visits = {visit.visit_id: visit for visit in raw.visits}
    for change in sorted(set(raw.visit_changes)):
        existed = visits.pop(change.visit_id, None) is not None
        if change.op != "D":
            visits[change.visit_id] = change
        yield change, existed, visits.values()


def trigger_replay(raw):
    flagged_workers = set()
    for change, _, visits in replay_changes(raw):
        worker_visits = group_rows(filter_visits_in_year(visits), "worker_id")[
            change.worker_id
        ]
        done_count = sum(visit.done is True for visit in worker_visits)
        if (
            change.op != "D"
            and done_count < 0.75 * len(worker_visits)
            and change.worker_id not in flagged_workers
        ):
            flagged_workers.add(change.worker_id)
            yield change.worker_id, change.change_id, len(worker_visits), done_count


def refused_misses(raw):
    for worker_id, visits in group_rows(
        filter_visits_in_year(sorted(raw.visits)), "worker_id"
    ).items():
        visit_count = done_count = 0
        for visit in visits:
            if done_count + bool(visit.done) < 0.75 * (visit_count + 1):
                yield worker_id, visit.visit_id, visit.visit_date, visit_count, done_count
            else:
                visit_count = visit_count + 1
                done_count = done_count + bool(visit.done)


def feed_anomalies(raw):
    for change, existed, _ in replay_changes(raw):
        if change.op == "I" and existed:
            yield change.change_id, change.op, change.visit_id, "already_exists"
        if change.op != "I" and not existed:
            yield change.change_id, change.op, change.visit_id, "no_such_row"


def visit_history(raw):
    events = [*raw.visits, *sorted(set(raw.visit_changes))]
    for visit_id, rows in group_rows(events, "visit_id").items():
        change_ids = [getattr(row, "change_id", None) for row in [*rows, None]]
        versions = [
            pair
            for pair in zip(rows, pairwise(change_ids))
            if getattr(pair[0], "op", "") != "D"
        ]
        for version, (row, validity_range) in enumerate(versions, 1):
            values = row.worker_id, row.home_id, row.visit_date, row.done, row.paid
            yield visit_id, version, *validity_range, *values


def attendance_threshold_sweep(raw):
    visits_per_worker = group_rows(
        filter_visits_in_year(sorted(raw.visits)), "worker_id"
    ).values()
    running_counts = [
        list(enumerate(accumulate(bool(row.done) for row in visits), 1))
        for visits in visits_per_worker
    ]
    for threshold, min_visits in product(range(50, 100, 5), (1, 5, 10, 20)):
        below_threshold = [
            [
                n >= min_visits and 100 * done_count < threshold * n
                for n, done_count in counts
            ]
            for counts in running_counts
        ]
        yield threshold, min_visits, sum(flags[-1] for flags in below_threshold), sum(
            map(any, below_threshold)
        )


def no_show_streaks(raw):
    past_visits = [
        visit
        for visit in sorted(raw.visits)
        if visit.visit_date and visit.visit_date <= TODAY
    ]
    for worker_id, visits in group_rows(
        sorted(past_visits, key=lambda row: row.visit_date), "worker_id"
    ).items():
        for done, streak in groupby(visits, lambda visit: bool(visit.done)):
            if len(streak := list(streak)) >= 3 and not done:
                yield worker_id, streak[0].visit_id, streak[0].visit_date, streak[
                    -1
                ].visit_date, len(streak)


def group_worked_shifts(shifts) -> dict:
    complete_shifts = [row for row in shifts if row.clock_in and row.clock_out]
    return group_rows(
        [row for row in complete_shifts if row.clock_in < row.clock_out], "employee_id"
    )


def net_hours_worked(raw):
    for employee_id, shifts in group_worked_shifts(raw.shifts).items():
        intervals = [shift[2:] for shift in shifts]
        segments = list(
            pairwise(
                sorted({timestamp for interval in intervals for timestamp in interval})
            )
        )
        covered = [
            any(start <= a and b <= end for start, end in intervals)
            for a, b in segments
        ]
        gross_micros = sum((end - start) // MICROSECOND for start, end in intervals)
        net_micros = sum(
            (b - a) // MICROSECOND
            for (a, b), is_covered in zip(segments, covered)
            if is_covered
        )
        yield employee_id, gross_micros, net_micros, sum(
            is_covered for is_covered, _ in groupby(covered)
        )


def monthly_timesheet(raw):
    month_starts = [
        datetime(year, month, 1) for year in range(2023, 2026) for month in range(1, 13)
    ]
    for (employee_id, shifts), (start, end) in product(
        group_worked_shifts(set(raw.shifts)).items(), pairwise(month_starts)
    ):
        overlaps = [
            min(row.clock_out, end) - max(row.clock_in, start) for row in shifts
        ]
        if overlap_micros := [
            overlap // MICROSECOND for overlap in overlaps if overlap > timedelta()
        ]:
            yield employee_id, start.date(), len(overlap_micros), sum(overlap_micros)


def iter_priced_visits(raw):
    """Yield each visit, its home (or None) and its applicable prices, highest precedence last."""
    homes = {home.home_id: home for home in raw.homes}
    prices = [
        row for row in sorted(raw.prices) if row.price is not None and row.valid_from
    ]
    prices_by_size = group_rows(
        sorted(prices, key=lambda row: row.valid_from), "home_size"
    )
    for visit in raw.visits:
        home, visit_date = homes.get(visit.home_id), visit.visit_date
        candidate_prices = prices_by_size[home.home_size] if home and visit_date else []
        yield visit, home, [
            row
            for row in candidate_prices
            if row.valid_from <= visit_date <= (row.valid_to or visit_date)
        ]


def visit_list_price(raw):
    for visit, _, prices in iter_priced_visits(raw):
        price_id, price = (
            (prices[-1].price_id, prices[-1].price) if prices else (None, None)
        )
        difference = None if None in (visit.paid, price) else visit.paid - price
        yield visit.visit_id, len(prices), price_id, price, difference


def owner_monthly_statement(raw):
    items_by_owner_month = defaultdict(list)
    for visit, home, prices in iter_priced_visits(raw):
        if (
            visit.done
            and visit.visit_date
            and home
            and home.owner_id in members(raw, "owner")
        ):
            price = prices[-1].price if prices else 0
            paid = visit.paid or 0
            line_item = 1, not prices, price, paid, price - paid
            items_by_owner_month[home.owner_id, visit.visit_date.replace(day=1)].append(
                line_item
            )
    return [
        (*key, *map(sum, zip(*line_items)))
        for key, line_items in items_by_owner_month.items()
    ]


def is_paid(visit) -> bool:
    return visit.paid is not None and 0 <= visit.paid < 10**8


def worker_monthly_earnings(raw):
    completed_by_worker = group_rows(
        [visit for visit in raw.visits if visit.done and visit.visit_date], "worker_id"
    )
    for worker_id in members(raw, "worker"):
        month_visit_pairs = [
            (visit.visit_date.replace(day=1), visit)
            for visit in completed_by_worker[worker_id]
        ]
        for month in dict(month_visit_pairs):
            month_visits = [
                visit
                for visit_month, visit in month_visit_pairs
                if visit_month == month
            ]
            ytd_visits = [
                visit
                for visit_month, visit in month_visit_pairs
                if month.replace(month=1) <= visit_month <= month
            ]
            earnings = [
                sum(row.paid for row in rows if is_paid(row))
                for rows in (month_visits, ytd_visits)
            ]
            yield worker_id, month, len(month_visits), sum(
                not is_paid(row) for row in month_visits
            ), *earnings


def revenue_rollup(raw):
    groups = defaultdict(list)
    for (visit, home, _), grain in product(iter_priced_visits(raw), range(4)):
        if visit.done and visit.visit_date and home and is_paid(visit):
            key = [visit.visit_date.year, home.city, home.home_size][:grain] + [
                None
            ] * (3 - grain)
            groups[grain, *key].append(visit)
    for key, visits in groups.items():
        yield *key, len(visits), len(group_rows(visits, "home_id")), sum(
            visit.paid for visit in visits
        )


def rejection_impact(raw):
    initial_batch = defaultdict(
        list, roster=raw.roster, homes=raw.homes, visits=raw.visits
    )
    outcomes = {
        (table, row_id): outcome
        for table, row_id, outcome in simulate_incremental_load(initial_batch)
    }
    homes = {home.home_id: home for home in raw.homes}
    impact_by_root_cause = defaultdict(list)
    rejected_member_ids = {
        row.member_id
        for row in raw.roster
        if outcomes.get(("roster", row[0])) != "accepted"
    }
    for visit in raw.visits:
        home, home_outcome = homes.get(visit.home_id), outcomes.get(
            ("homes", visit.home_id)
        )
        if outcomes["visits", visit[0]] != "no_parent" or visit[1] not in members(
            raw, "worker"
        ):
            continue
        if visit.worker_id in rejected_member_ids:
            impact_by_root_cause["workers", visit.worker_id].append(
                home_outcome == "accepted"
            )
        elif home and home.owner_id not in rejected_member_ids & members(raw, "owner"):
            impact_by_root_cause["homes", home.home_id].append(True)
        elif home_outcome == "no_parent":
            impact_by_root_cause["owners", home.owner_id].append(True)
        elif home:
            impact_by_root_cause["homes", home.home_id].append(False)
    return [
        (*key, len(sole_cause_flags), sum(sole_cause_flags))
        for key, sole_cause_flags in impact_by_root_cause.items()
    ]


def check_sole_author(raw):
    for post in raw.posts:
        authors = group_rows(
            group_rows(raw.authorship, "post_id")[post.post_id], "person_id"
        )
        if len(authors) > 1 and not post.is_shared:
            yield post.post_id, len(authors), min(authors)


def check_primary_key(raw):
    for row in raw.authorship:
        if None in row or raw.authorship.count(row) > 1:
            yield *row, "null_key" if None in row else "repeated_key"


def check_unique(raw):
    constrained_values = [
        (row.person_id, "people_email", row.email) for row in raw.people
    ]
    for row in raw.roster:
        if row.member_kind in ("worker", "owner") and row.tax_id is not None:
            constrained_values.append(
                (row.member_id, f"{row.member_kind}_tax_id", row.tax_id.rstrip(" "))
            )
    first_row_ids = {}
    for row_id, constraint, value in sorted(constrained_values):
        if (
            value is not None
            and first_row_ids.setdefault((constraint, value), row_id) != row_id
        ):
            yield constraint, row_id, first_row_ids[constraint, value]


def check_foreign_key(raw):
    parent_keys = {
        f"{kind}_id": members(raw, kind) for kind in ("employee", "owner", "worker")
    }
    for rows in (raw.people, raw.posts, raw.homes):
        parent_keys[rows[0]._fields[0]] = {row[0] for row in rows}
    for table in ("shifts", "homes", "visits", "addresses", "authorship"):
        for row, (column, ids) in product(getattr(raw, table), parent_keys.items()):
            if (value := getattr(row, column, None)) not in {None, *ids}:
                yield table, row[0], column, value


def iter_cells(raw, *tables: str):
    for table in tables:
        for row in getattr(raw, table):
            yield from (
                (table, row, column, value) for column, value in row._asdict().items()
            )


def check_not_null(raw):
    nullable_columns = {
        "email",
        "published_at",
        "body",
        "unit_label",
        "valid_to",
        "feedback",
    }
    required_for_kinds = {"passcode": {"employee"}, "tax_id": {"worker", "owner"}}
    tables = ("roster", "people", "posts", "homes", "prices", "visits")
    for table, row, column, value in iter_cells(raw, *tables):
        if table == "roster" and row.member_kind not in required_for_kinds.get(
            column, {row.member_kind}
        ):
            continue
        has_default = column == "is_shared" and column in row.left_out
        if value is None and column not in nullable_columns and not has_default:
            yield table, row[0], column


def check_type_bounds(raw):
    max_lengths = {
        "tax_id": 11,
        "postcode": 10,
        "home_size": 10,
        "house_no": 5,
        "kind": 1,
    }
    unbounded_columns = {
        ("posts", "body"),
        ("visits", "feedback"),
        ("homes", "house_no"),
    }
    tables = ("roster", "people", "posts", "addresses", "homes", "prices", "visits")
    for table, row, column, value in iter_cells(raw, *tables):
        if column in ("paid", "price") and abs(value or 0) >= 10**8:
            yield table, row[0], column, "overflow", None
        has_max_length = (
            isinstance(value, str) and (table, column) not in unbounded_columns
        )
        if has_max_length and (length := len(value.rstrip(" "))) > max_lengths.get(
            column, 100
        ):
            yield table, row[0], column, "too_long", length


def check_allowed_values(raw):
    for table, row, column, value in iter_cells(raw, "people", "homes", "prices"):
        if (
            column == "kind"
            and value is not None
            and value.rstrip(" ") not in ("L", "A")
        ):
            yield table, row[0], value
        if column == "home_size" and value not in (None, "pequena", "media", "grande"):
            yield table, row[0], value


def check_row_rule(raw):
    for visit in raw.visits:
        if (is_negative := (visit.paid or 0) < 0) or visit.done is False:
            yield visit.visit_id, visit.done, visit.paid, is_negative


def check_period(raw):
    for request in set(raw.schedule_requests):
        if request.recurrence not in ("quinzenal", "mensal"):
            yield request.request_id, request.plan_kind, request.recurrence


def check_address_owner(raw):
    reasons = {None: "no_person"} | {
        person.person_id: "not_reader" for person in raw.people
    }
    for address_id, person_id, *_ in raw.addresses:
        if person_id not in get_reader_ids(raw):
            yield address_id, person_id, reasons.get(person_id, "unknown_person")


def check_author_role(raw):
    return [
        tuple(row) for row in raw.authorship if row.person_id in get_reader_ids(raw)
    ]


def check_post_shared(raw):
    is_shared_by_post = {post.post_id: post.is_shared for post in raw.posts}
    for row in raw.authorship:
        if not is_shared_by_post.get(row.post_id):
            yield *row, (
                "not_shared" if row.post_id in is_shared_by_post else "unknown_post"
            )


REFERENCE_IMPLEMENTATIONS = {
    func.__name__: func
    for func in (
        *(
            trigger_replay,
            refused_misses,
            feed_anomalies,
            visit_history,
            rejection_impact,
        ),
        *(
            attendance_threshold_sweep,
            no_show_streaks,
            net_hours_worked,
            monthly_timesheet,
        ),
        *(
            visit_list_price,
            owner_monthly_statement,
            worker_monthly_earnings,
            revenue_rollup,
        ),
        *(
            check_sole_author,
            check_primary_key,
            check_unique,
            check_foreign_key,
            check_not_null,
        ),
        *(check_type_bounds, check_allowed_values, check_row_rule, check_period),
        *(check_address_owner, check_author_role, check_post_shared),
    )
}


@pytest.fixture(scope="module")
def looped_runs(request, spark, awkward_dir):
    return run_jobs_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def raw(awkward) -> SimpleNamespace:
    row_types = {
        name: namedtuple(name, arrow_table(name, []).column_names) for name in awkward
    }
    return SimpleNamespace(
        **{name: list(map(row_types[name]._make, awkward[name])) for name in row_types}
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(looped_runs, raw, name):
    expected = Counter(REFERENCE_IMPLEMENTATIONS[name](raw))
    assert expected
    assert collect_multiset(looped_runs[name].result()) == expected
