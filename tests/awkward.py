"""Small random tables covering the edge cases that the raw schemas allow.

Values are drawn from small domains around boundary values, so ties, duplicates, nulls and orphaned
foreign keys are common, and one hot key accounts for about a third of each table. All names,
emails, passcodes and tax IDs are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Ana",
    "Ana",
    "ana",
    "Zoé",
    "Zoé",
    "Édi 🧹",
    "",
    " ",
    "n" * 100 + "  ",
    "🧹" * 100,
]
PASSCODES = ["pw", "pw", "PW", "pw ", "", "é", "other"]
EMAILS = [
    "a@x.example",
    "A@x.example",
    " a@x.example",
    "É@x.example",
    "é@x.example",
    "",
    " ",
]
SIZES = ["pequena", "media", "grande"]
STREETS = [
    "Rua A",
    "rua  a ",
    "Rua Ab",
    "Rua Abcd",
    "Rua Abcdef",
    "Rua 🧹é",
    "Avenida",
    "ab",
    "b",
]
FEEDBACK = [
    "",
    "NULL",
    "\\N",
    ' a, "b"\r\n\tc\\n ',
    "great clean job",
    "never came",
    "great job",
]
EDGE_CASE_AMOUNTS = ["-0.01", "0", "99999999.99", "100000000", "-100000000"]
OVERLONG_TEXT = "x" * 101

# Dates near year and month boundaries, "today", and the start of daylight saving in New York.
DAYS = [date(2023, 12, 30), date(2024, 2, 28), date(2024, 3, 9), date(2024, 8, 31)]
DAYS += [date(2024, 11, 30), date(2024, 12, 3), date(2024, 12, 30)]
SHIFT_HOURS = [-3, 0, 0.5, 1, 8, 8, 8, 16, 16.5, 24, 900]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, share: float = 0.08):
        """Return null or one of ``edge_cases`` with probability ``share``, else ``default``."""
        return self.choice([None, *edge_cases]) if self.random() < share else default

    def ids(self, count: int) -> list[int]:
        """Return distinct IDs with gaps, in random order."""
        return self.sample(range(1, 2 * count), count)

    def pointer(self, ids: list[int]) -> int | None:
        """Return a foreign key skewed toward ``ids[0]``, occasionally null or orphaned."""
        parent_id = ids[0] if self.random() < 1 / 3 else self.choice(ids)
        return self.mostly(parent_id, 9_000, self.randint(1, 50))

    def day(self) -> date:
        return self.choice(DAYS) + timedelta(days=self.randrange(4))

    def moment(self) -> datetime:
        midnight = datetime.combine(self.day(), datetime.min.time())
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return midnight + timedelta(minutes=30 * self.randrange(48)) + jitter

    def amount(self) -> Decimal | None:
        edge_cases = map(Decimal, EDGE_CASE_AMOUNTS)
        return self.mostly(
            Decimal(self.randint(1, 30_000)) / 100, *edge_cases, share=0.15
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, as tuples in schema order."""
    rng = _RandomDataGenerator(seed)
    kinds = ["employee", "worker", "owner"] * 18 + ["guest"] * 4
    roster = [
        (
            member_id,
            kind,
            rng.mostly(rng.choice(NAMES), OVERLONG_TEXT),
            rng.mostly(rng.choice(PASSCODES), OVERLONG_TEXT),
            rng.mostly(
                f"{rng.randrange(70):011}" + " " * rng.randrange(2), "", "1" * 12
            ),
        )
        for member_id, kind in zip(rng.ids(len(kinds)), kinds, strict=True)
    ]
    members = {kind: [row[0] for row in roster if row[1] == kind] for kind in kinds}
    tables = {
        "roster": roster,
        "shifts": _generate_shifts(rng, members["employee"][:-3]),
        **_generate_blog_tables(rng),
        **_generate_agency_tables(rng, members["worker"][:-2], members["owner"]),
    }
    return tables | _generate_incremental_tables(rng, tables)


def _generate_incremental_tables(
    rng: _RandomDataGenerator, tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    """Resample existing rows with IDs that are new, already in use, or referenced by orphans."""

    def resample(table: str, count: int) -> list[tuple]:
        ids = [*range(1, 2 * len(tables[table])), 9_000]
        rows = rng.choices(tables[table], k=count)
        return [(rng.choice([row[0], *rng.sample(ids, 2)]), *row[1:]) for row in rows]

    incremental_tables = {
        "later_roster": [
            (*row[:-1], rng.choice([row[-1], f"{rng.randrange(60, 80):011}"]))
            for row in resample("roster", 150)
        ],
        "later_homes": resample("homes", 60),
        "later_visits": resample("visits", 150),
        "live_requests": [
            (rng.randint(1, 3), *row) for row in resample("schedule_requests", 240)
        ],
    }
    return {
        table: [
            (arrival_id, *row)
            for arrival_id, row in zip(rng.ids(len(rows)), rows, strict=True)
        ]
        for table, rows in incremental_tables.items()
    }


def _add_duplicates(rng: _RandomDataGenerator, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_shifts(rng: _RandomDataGenerator, employees: list[int]) -> list[tuple]:
    rows = []
    for _ in range(220):
        start = rng.moment()
        end = rng.mostly(start + timedelta(hours=rng.choice(SHIFT_HOURS)), share=0.2)
        rows.append(
            (rng.randint(1, 90), rng.pointer(employees), rng.mostly(start), end)
        )
    return _add_duplicates(rng, rows)


def _generate_blog_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    person_ids, post_ids = rng.ids(70), rng.ids(50)
    people = [
        (
            person_id,
            rng.mostly(rng.choice(NAMES), OVERLONG_TEXT),
            rng.mostly(rng.choice(PASSCODES), OVERLONG_TEXT),
            rng.mostly(
                rng.choice(["L", "A", "A", "L ", "A  "]),
                "l",
                " A",
                "",
                "LA",
                share=0.15,
            ),
            rng.mostly(f"p{person_id}@x.example", *EMAILS, OVERLONG_TEXT, share=0.4),
        )
        for person_id in person_ids
    ]
    omitted_columns = [
        [],
        [],
        [],
        ["is_shared"],
        ["published_at", "published_at"],
        [None, "title"],
    ]
    posts = [
        (
            post_id,
            rng.mostly(rng.moment(), datetime(2024, 3, 10, 2, 30), share=0.3),
            rng.mostly(rng.choice(NAMES), OVERLONG_TEXT),
            rng.choice([None, "text"]),
            rng.mostly(True, False, share=0.3),
            rng.choice(omitted_columns),
        )
        for post_id in post_ids
    ]
    addresses = [
        (
            address_id,
            rng.pointer(person_ids),
            rng.mostly("Centro", "", "a; b", OVERLONG_TEXT, share=0.3),
            rng.mostly(rng.choice(STREETS), share=0.3),
            rng.mostly("12345", "123456", "1       ", share=0.3),
            rng.mostly("01000-000", "0" * 11, share=0.2),
            rng.randint(1, 60),
        )
        for address_id in rng.ids(110)
    ]
    authorship = [(rng.pointer(person_ids), rng.pointer(post_ids)) for _ in range(110)]

    attempts = []
    for attempt_id in rng.ids(260):
        person = people[0] if rng.random() < 1 / 3 else rng.choice(people)
        attempted_at = datetime(2024, 11, 2, 23, 30) + timedelta(
            minutes=5 * rng.randrange(45)
        )
        email = rng.mostly(person[4], *EMAILS[:2], share=0.4)
        attempts.append(
            (
                attempt_id,
                attempted_at,
                email,
                rng.mostly(person[2], *PASSCODES, share=0.7),
            )
        )
    return {
        "people": people,
        "posts": posts,
        "addresses": addresses,
        "authorship": _add_duplicates(rng, authorship),
        "login_attempts": _add_duplicates(rng, attempts),
    }


def _generate_agency_tables(
    rng: _RandomDataGenerator, workers: list[int], owners: list[int]
) -> dict[str, list[tuple]]:
    home_ids, visit_ids = rng.ids(60), rng.ids(400)
    edge_case_numbers = [
        "",
        " +007 ",
        "-2147483648",
        "2147483648",
        "12B",
        "12.0",
        "1e1",
        "1\t",
        "١",
    ]
    homes = [
        (
            home_id,
            rng.pointer(owners),
            rng.mostly("Lima", "lima ", "", OVERLONG_TEXT, "Porto", share=0.2),
            rng.mostly(rng.choice(["Sul", "Norte"]), ""),
            rng.mostly(rng.choice(STREETS), "", OVERLONG_TEXT),
            rng.mostly("", " ", "Apto 1", OVERLONG_TEXT, share=0.4),
            rng.mostly(str(rng.randint(1, 3)), *edge_case_numbers, share=0.25),
            rng.mostly(rng.choice(SIZES), "Media", "media ", "muito grande"),
        )
        for home_id in home_ids
    ]
    prices = [
        (
            price_id,
            rng.mostly(rng.choice(SIZES), "Media"),
            rng.amount(),
            rng.mostly(rng.day()),
            rng.mostly(rng.day(), share=0.3),
        )
        for price_id in rng.ids(40)
    ]
    completion_rates = {worker: rng.choice([0.4, 0.75, 1.0, 1.0]) for worker in workers}

    def generate_visit_values() -> tuple:
        worker = rng.pointer(workers)
        done = rng.random() < completion_rates.get(worker, 0.5)
        feedback = rng.mostly(rng.choice(FEEDBACK), share=0.3)
        visit_date = rng.mostly(rng.day())
        return (
            worker,
            rng.pointer(home_ids),
            visit_date,
            rng.mostly(done),
            feedback,
            rng.amount(),
        )

    visits = [
        (visit_id, *generate_visit_values(), rng.moment()) for visit_id in visit_ids
    ]
    reusable_rows = [visit[:-1] for visit in visits[:40]]
    changes = []
    for change_id in rng.ids(200):
        visit_id = rng.choice(
            [visit_ids[0], rng.choice(visit_ids), rng.randint(900, 930)]
        )
        row = (
            rng.choice(reusable_rows)
            if rng.random() < 0.3
            else (visit_id, *generate_visit_values())
        )
        reusable_rows += [row] * 3
        changes.append((change_id, rng.moment(), rng.choice("IIIUUDX"), *row))

    requests = []
    for request_id in rng.ids(160):
        requested_at = rng.moment()
        requests.append(
            (
                request_id,
                requested_at,
                rng.choice(["until", "count"] * 8 + ["other"]),
                rng.pointer(workers),
                rng.pointer(home_ids),
                rng.mostly(
                    rng.choice(["quinzenal", "mensal"]), "", "Mensal", "mensal "
                ),
                rng.mostly(
                    requested_at.date()
                    + timedelta(days=rng.choice([-40, 0, 14, 29, 60, 800]))
                ),
                rng.mostly(rng.choice([-1, 0, 1, 2, 3, 30])),
            )
        )
    return {
        "homes": homes,
        "prices": prices,
        "visits": visits,
        "visit_changes": _add_duplicates(rng, changes),
        "schedule_requests": _add_duplicates(rng, requests),
    }
