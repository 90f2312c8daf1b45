"""Naive reference implementations used to verify the optimized computations."""

import calendar
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from itertools import islice, takewhile


def expand_recurrence(day: date, recurrence: str) -> Iterator[date]:
    """Yield the recurring dates after ``day``, computing each from the previous occurrence."""
    while recurrence in ("mensal", "quinzenal"):
        if recurrence == "quinzenal":
            day += timedelta(days=14)
        else:
            year = day.year + day.month // 12
            month = day.month % 12 + 1
            day = date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
        yield day


def first_come_first_served(requests: list[tuple], visits: list[tuple]) -> list[tuple]:
    """Process deduplicated requests in id order, returning (id, date count, outcome) for each."""
    return decide_in_order(sorted(set(requests)), visits)


def decide_on_arrival(arrivals: list[tuple], visits: list[tuple]) -> list[tuple]:
    """Process each request on first arrival, returning (id, delivery, date count, outcome)."""
    first_arrivals = {}
    for _, delivery, *request in sorted(arrivals, key=lambda row: (row[1], row[0])):
        first_arrivals.setdefault(request[0], (delivery, request))
    decisions = decide_in_order(
        [request for _, request in first_arrivals.values()], visits
    )
    return [
        (request_id, first_arrivals[request_id][0], *decision)
        for request_id, *decision in decisions
    ]


def decide_in_order(requests: list, visits: list[tuple]) -> list[tuple]:
    """Process requests in list order, returning (id, date count, outcome) for each."""
    booked_slots = {(visit[1], visit[3]) for visit in visits}
    decisions = []
    for request_id, created_at, kind, worker, _, recurrence, until, count in requests:
        dates = expand_recurrence(created_at.date(), recurrence)
        if worker is not None and kind == "count":
            requested_slots = {
                (worker, day) for day in islice(dates, max(count or 0, 0))
            }
        elif worker is not None and kind == "until" and until:
            requested_slots = {(worker, day) for day in takewhile(until.__ge__, dates)}
        else:
            requested_slots = set()
        outcome = (
            "empty"
            if not requested_slots
            else "clash" if requested_slots & booked_slots else "booked"
        )
        if outcome == "booked":
            booked_slots |= requested_slots
        decisions.append((request_id, len(requested_slots), outcome))
    return decisions


def simulate_incremental_load(tables: dict[str, list[tuple]]) -> list[tuple]:
    """Insert the agency's rows one at a time, returning (table, id, final outcome) for each."""
    existing_keys, outcomes = set(), {}

    def is_valid_text(text: str | None, max_length: int = 100) -> bool:
        return text is not None and len(text.rstrip(" ")) <= max_length

    # Each validator returns a row's foreign keys and unique keys, or None if a value is invalid.
    def validate_member(member_id, kind, name, _, tax_id):
        if is_valid_text(name) and is_valid_text(tax_id, 11):
            return set(), {(kind, member_id), (kind, tax_id.rstrip(" "))}

    def validate_home(home_id, owner, city, district, street, unit, house_no, size):
        is_integer = re.fullmatch(" *[+-]?[0-9]+ *", house_no or "")
        has_address_and_owner = (
            all(map(is_valid_text, (city, district, street, unit or "")))
            and owner is not None
        )
        has_valid_size = size in ("pequena", "media", "grande")
        if (
            is_integer
            and -(2**31) <= int(house_no) < 2**31
            and has_address_and_owner
            and has_valid_size
        ):
            return {("owner", owner)}, {("home", home_id)}

    def validate_visit(visit_id, worker, home_id, day, done, _, paid, __):
        if None not in (worker, home_id, day, done, paid) and 0 <= paid < 10**8:
            return {("worker", worker), ("home", home_id)}, {
                ("visit", visit_id, day, worker)
            }

    def insert(source: str, row_id: int, row_keys: tuple[set, set] | None) -> None:
        if not row_keys:
            outcome = "bad_value"
        elif not row_keys[0] <= existing_keys:
            outcome = "no_parent"
        elif row_keys[1] & existing_keys:
            outcome = "repeated_key"
        else:
            outcome = "readmitted" if (source, row_id) in outcomes else "accepted"
            existing_keys.update(row_keys[1])
        outcomes[source, row_id] = outcome

    validators = {
        "roster": validate_member,
        "homes": validate_home,
        "visits": validate_visit,
    }
    for is_incremental in (False, True):
        for table, validate in validators.items():
            candidates = [(table, row[0], row) for row in sorted(tables[table])]
            if is_incremental:
                incremental_table = f"later_{table}"
                candidates += [
                    (incremental_table, row[0], row[1:])
                    for row in sorted(tables[incremental_table])
                ]
            for source, row_id, row in candidates:
                is_ignored = table == "roster" and row[1] not in ("worker", "owner")
                if not is_ignored and outcomes.get((source, row_id)) != "accepted":
                    insert(source, row_id, validate(*row))
    return [(*row, outcome) for row, outcome in outcomes.items()]


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, omitting the roots."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[column] + 1)
            )
    return costs[-1]
