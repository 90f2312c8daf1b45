"""Table schemas and constraints for the three systems, shared by loads, appends and audits."""

from pyspark.sql import functions as F

from dutybook.functions.wallclock import moment
from dutybook.operators.spec import Check, Field, ForeignKey, TableSpec

# Stored codes for blog account types and home sizes.
READER = "L"
AUTHOR = "A"
HOME_SIZES = ("pequena", "media", "grande")

IS_READER = f"rtrim(kind) = '{READER}'"
IS_AUTHOR = f"rtrim(kind) = '{AUTHOR}'"

MONEY = "decimal(10,2)"
VALID_PAYMENT = "paid >= 0 AND paid < 100000000"
# Only completed visits satisfy this constraint. Audits report violations, but loads don't enforce
# it because it would reject every booking and no-show.
VALID_COMPLETED_VISIT = "done AND paid >= 0"

_FULL_NAME = Field("full_name", required=True, max_length=100)
_PASSCODE = Field("passcode", required=True, max_length=100)
_TAX_ID = Field("tax_id", required=True, max_length=11, fixed_width=True)
_HOME_SIZE = Field("home_size", required=True, max_length=10, allowed=HOME_SIZES)


def _id(name: str, required: bool = True) -> Field:
    return Field(name, "bigint", required)


EMPLOYEES = TableSpec(
    "employees",
    fields=(_id("employee_id"), _FULL_NAME, _PASSCODE),
    serial="employee_id",
    primary_key=("employee_id",),
)

SHIFTS = TableSpec(
    "shifts",
    fields=(
        _id("shift_id"),
        _id("employee_id", required=False),
        Field("clock_in", "timestamp_ntz", default=moment),
        Field("clock_out", "timestamp_ntz"),
    ),
    serial="shift_id",
    foreign_keys=(ForeignKey("unknown_employee", "employee_id", "employees"),),
)

PEOPLE = TableSpec(
    "people",
    fields=(
        _id("person_id"),
        _FULL_NAME,
        _PASSCODE,
        Field(
            "kind",
            required=True,
            max_length=1,
            fixed_width=True,
            allowed=(READER, AUTHOR),
        ),
        Field("email", max_length=100),
    ),
    serial="person_id",
    primary_key=("person_id",),
    unique=("email",),
)

POSTS = TableSpec(
    "posts",
    fields=(
        _id("post_id"),
        Field("published_at", "timestamp_ntz", default=moment),
        Field("title", required=True, max_length=100),
        Field("body"),
        Field("is_shared", "boolean", required=True, default=lambda _: F.lit(False)),
    ),
    serial="post_id",
    primary_key=("post_id",),
)

ADDRESSES = TableSpec(
    "addresses",
    fields=(
        _id("address_id"),
        _id("person_id", required=False),
        Field("district", max_length=100),
        Field("street", max_length=100),
        Field("house_no", max_length=5),
        Field("postcode", max_length=10),
    ),
    serial="address_id",
    primary_key=("address_id",),
    foreign_keys=(
        ForeignKey(
            "unknown_person",
            "person_id",
            "people",
            Check("not_reader", "kind", IS_READER),
        ),
    ),
)

AUTHORSHIP = TableSpec(
    "authorship",
    fields=(_id("person_id"), _id("post_id")),
    primary_key=("person_id", "post_id"),
    foreign_keys=(
        ForeignKey(
            "unknown_person",
            "person_id",
            "people",
            Check("not_author", "kind", IS_AUTHOR),
        ),
        ForeignKey(
            "unknown_post",
            "post_id",
            "posts",
            Check("not_shared", "is_shared", "is_shared"),
        ),
    ),
)

WORKERS = TableSpec(
    "workers",
    fields=(_id("worker_id"), _FULL_NAME, _TAX_ID),
    serial="worker_id",
    primary_key=("worker_id",),
    unique=("tax_id",),
)

OWNERS = TableSpec(
    "owners",
    fields=(_id("owner_id"), _FULL_NAME, _TAX_ID),
    serial="owner_id",
    primary_key=("owner_id",),
    unique=("tax_id",),
)

HOMES = TableSpec(
    "homes",
    fields=(
        _id("home_id"),
        _id("owner_id"),
        Field("city", required=True, max_length=100),
        Field("district", required=True, max_length=100),
        Field("street", required=True, max_length=100),
        Field("unit_label", max_length=100),
        Field("house_no", "int", required=True),
        _HOME_SIZE,
    ),
    serial="home_id",
    primary_key=("home_id",),
    foreign_keys=(ForeignKey("unknown_owner", "owner_id", "owners"),),
)

PRICES = TableSpec(
    "prices",
    fields=(
        _id("price_id"),
        _HOME_SIZE,
        Field("price", MONEY, required=True),
        Field("valid_from", "date", required=True),
        Field("valid_to", "date"),
    ),
    serial="price_id",
    primary_key=("price_id",),
)

VISITS = TableSpec(
    "visits",
    fields=(
        _id("visit_id"),
        _id("worker_id"),
        _id("home_id"),
        Field("visit_date", "date", required=True),
        Field("done", "boolean", required=True),
        Field("feedback"),
        Field("paid", MONEY, required=True),
    ),
    serial="visit_id",
    primary_key=("visit_id", "visit_date", "worker_id"),
    checks=(Check("paid_range", "paid", VALID_PAYMENT),),
    foreign_keys=(
        ForeignKey("unknown_worker", "worker_id", "workers"),
        ForeignKey("unknown_home", "home_id", "homes"),
    ),
    carried=("recorded_at",),
)

# Target table for each ``member_kind`` in the raw roster.
MEMBER_TABLES = {"employee": EMPLOYEES, "worker": WORKERS, "owner": OWNERS}
