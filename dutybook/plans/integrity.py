"""Audits of the raw tables against the declared rules. Each check returns what breaks its rule.

Unlike a load, a check takes every table as it is: a parent counts whether or not it is valid.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook import catalog
from dutybook.operators import constraints
from dutybook.operators.agency import scheduling
from dutybook.operators.blog import roles
from dutybook.operators.loading import is_omitted
from dutybook.operators.spec import Field, TableSpec
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables
from dutybook.sources.sinks import get_part_name, run_in_parallel

# The raw roster holds the columns of all three kinds of member.
_ROSTER = replace(
    catalog.EMPLOYEES,
    name="roster",
    fields=(*catalog.EMPLOYEES.fields, catalog.WORKERS["tax_id"]),
)
# The tables whose own values have rules, beyond their keys.
_VALUE_TABLES = (
    _ROSTER,
    catalog.PEOPLE,
    catalog.POSTS,
    catalog.ADDRESSES,
    catalog.HOMES,
    catalog.PRICES,
    catalog.VISITS,
)
_CHILD_TABLES = (
    catalog.SHIFTS,
    catalog.ADDRESSES,
    catalog.AUTHORSHIP,
    catalog.HOMES,
    catalog.VISITS,
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every missing required value."""
    raw = RawTables(spark, data_dir)
    only_where = {
        "roster": {
            name: _member_kind_has_column(name) for name in ("passcode", "tax_id")
        },
        "posts": {"is_shared": ~is_omitted("is_shared")},
    }
    found = []
    for spec in _VALUE_TABLES:
        if required := [
            field.name for field in _get_value_fields(spec) if field.required
        ]:
            rows = constraints.check_not_null(
                raw[spec.name], required, only_where.get(spec.name)
            )
            found.append(_format_violations(spec, rows, "col_name"))
    return _union(found)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text that is too long and money that overflows its declared type."""
    raw = RawTables(spark, data_dir)
    details = ("col_name", "rule_name", "text_length")
    return _union(
        _format_violations(
            spec,
            constraints.check_type_bounds(raw[spec.name], _get_value_fields(spec)),
            *details,
        )
        for spec in _VALUE_TABLES
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author links whose key is incomplete or repeated."""
    authorship = RawTables(spark, data_dir)["authorship"]
    return constraints.check_primary_key(authorship, catalog.AUTHORSHIP.primary_key)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later rows that repeat an email or a tax id."""
    raw = RawTables(spark, data_dir)
    rules = {
        "people_email": catalog.PEOPLE,
        "worker_tax_id": catalog.WORKERS,
        "owner_tax_id": catalog.OWNERS,
    }
    found = []
    for rule, spec in rules.items():
        fields = [spec[name] for name in spec.unique]
        rows = constraints.check_unique(
            _get_source_rows(raw, spec.name), fields, spec.serial
        )
        row_id = F.col(spec.serial).alias("row_id")
        found.append(
            rows.select(F.lit(rule).alias("rule_name"), row_id, "first_row_id")
        )
    return _union(found)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that point to no parent row."""
    raw = RawTables(spark, data_dir)
    found = []
    for spec in _CHILD_TABLES:
        for key in spec.foreign_keys:
            parent = _get_source_rows(raw, key.parent)
            rows = constraints.check_foreign_key(raw[spec.name], key.column, parent)
            details = F.lit(key.column).alias("col_name"), F.col(key.column).alias(
                "missing_id"
            )
            found.append(_format_violations(spec, rows, *details))
    return _union(found)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kinds of person and sizes of home that are not on their lists."""
    raw = RawTables(spark, data_dir)
    return _union(
        _format_violations(
            spec,
            constraints.check_allowed_values(raw[spec.name], field),
            F.col(field.name).alias("bad_value"),
        )
        for spec in _VALUE_TABLES
        for field in spec.fields
        if field.allowed
    )


def check_row_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that are not done or have a negative payment; a load refuses only the latter."""
    visits = RawTables(spark, data_dir)["visits"]
    unsettled = constraints.check_row_rule(
        visits, F.expr(catalog.VALID_COMPLETED_VISIT)
    )
    negative_paid = (F.col("paid") < 0).eqNullSafe(True).alias("negative_paid")
    return unsettled.select("visit_id", "done", "paid", negative_paid)


def check_address_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that don't belong to a reader."""
    raw = RawTables(spark, data_dir)
    addresses = raw["addresses"].select("address_id", "person_id")
    return roles.check_address_owner(addresses, raw["people"])


def check_author_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author links whose person is a reader."""
    raw = RawTables(spark, data_dir)
    return roles.check_author_role(raw["authorship"], raw["people"])


def check_post_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author links to posts that are not shared."""
    raw = RawTables(spark, data_dir)
    return roles.check_post_shared(raw["authorship"], raw["posts"])


def check_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduling requests with an invalid recurrence."""
    requests = RawTables(spark, data_dir)["schedule_requests"]
    return scheduling.check_period(
        requests.select("request_id", "plan_kind", "recurrence")
    )


# Every check, with SQL for the table and the row that one of its findings is about.
_AUDIT_CHECKS = (
    (check_not_null, "source_table", "row_id"),
    (check_type_bounds, "source_table", "row_id"),
    (check_primary_key, "'authorship'", "person_id"),
    (check_unique, "if(rule_name = 'people_email', 'people', 'roster')", "row_id"),
    (check_foreign_key, "source_table", "row_id"),
    (check_allowed_values, "source_table", "row_id"),
    (check_row_rule, "'visits'", "visit_id"),
    (check_address_owner, "'addresses'", "address_id"),
    (check_author_role, "'authorship'", "person_id"),
    (check_post_shared, "'authorship'", "person_id"),
    (check_period, "'schedule_requests'", "request_id"),
)
_AUDITED_TABLES = [spec.name for spec in _VALUE_TABLES + _CHILD_TABLES] + [
    "schedule_requests"
]


def integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every check on all three systems; returns the number of violations per check.

    Writes ``violations``, with each finding in full as JSON in ``details``, and ``summary``.
    """
    raw = RawTables(spark, data_dir)
    out = open_run("integrity_audit", raw, _AUDITED_TABLES, out_dir)

    def run(check, table: str, row_id: str) -> DataFrame:
        findings = check(spark, data_dir).select(
            F.lit(check.__name__).alias("check_name"),
            F.expr(table).alias("source_table"),
            F.col(row_id).alias("row_id"),
            F.to_json(F.struct("*")).alias("details"),
        )
        return out.write(get_part_name("violations", check.__name__), findings)

    parts = run_in_parallel(
        spark, *[lambda audited=audited: run(*audited) for audited in _AUDIT_CHECKS]
    )
    violations = out.read_appended("violations", parts[0].schema)
    counts = [
        F.count_if(F.col("check_name") == check.__name__).alias(check.__name__)
        for check, *_ in _AUDIT_CHECKS
    ]
    summary = violations.agg(*counts).unpivot([], None, "check_name", "violations")
    return out.write("summary", summary.withColumn("passed", F.col("violations") == 0))


def _get_value_fields(spec: TableSpec) -> list[Field]:
    return [field for field in spec.fields if field.name != spec.serial]


def _get_source_rows(raw: RawTables, table: str) -> DataFrame:
    """The raw rows that are meant for a declared table."""
    kinds = {spec.name: kind for kind, spec in catalog.MEMBER_TABLES.items()}
    return raw.members(kinds[table]) if table in kinds else raw[table]


def _member_kind_has_column(column: str) -> Column:
    kinds = [
        kind for kind, spec in catalog.MEMBER_TABLES.items() if column in spec.columns
    ]
    return F.col("member_kind").isin(kinds)


def _format_violations(
    spec: TableSpec, rows: DataFrame, *details: Column | str
) -> DataFrame:
    """Findings as the table's name, the row's first column and the ``details``."""
    table = F.lit(spec.name)
    row_id = F.col(rows.columns[0])
    return rows.select(table.alias("source_table"), row_id.alias("row_id"), *details)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)
