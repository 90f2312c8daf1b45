"""Register the tables and routines as views and functions for use from Spark SQL.

Spark rewrites calls to these functions as joins, so they can be applied to entire tables.
"""

import re
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.catalog import IS_READER, MEMBER_TABLES
from dutybook.defaults import YEAR
from dutybook.functions.attendance import rate_pct
from dutybook.operators.agency import attendance, scheduling
from dutybook.operators.blog.accounts import PASSCODE_HASH_COLUMN
from dutybook.operators.mutation import add_hash_column
from dutybook.plans import blog, timeclock
from dutybook.sources.raw import RAW_SCHEMAS, RawTables
from dutybook.sources.sinks import run_in_parallel

_ATTENDANCE_RATE_SQL = """
    attendance_rate(worker BIGINT, calendar_year INT) RETURNS DOUBLE
    RETURN coalesce(
        (SELECT max(rate_pct) FROM yearly_attendance
         WHERE worker_id = worker AND visit_year = calendar_year),
        0)
"""
_IS_READER_SQL = f"""
    is_reader(person BIGINT) RETURNS BOOLEAN
    RETURN coalesce((SELECT bool_or({IS_READER}) FROM people WHERE person_id = person), false)
"""
_IS_SHARED_POST_SQL = """
    is_shared_post(post BIGINT) RETURNS BOOLEAN
    RETURN (SELECT bool_or(is_shared) FROM posts WHERE post_id = post)
"""
_LOG_IN_SQL = f"""
    log_in(typed_email STRING, typed_passcode STRING)
    RETURNS TABLE (person_id BIGINT, full_name STRING, kind STRING)
    RETURN SELECT person_id, full_name, rtrim(kind) FROM credentials
           WHERE email = typed_email AND {PASSCODE_HASH_COLUMN} = md5(typed_passcode)
"""

REPORTS = {
    "hours_worked_ranking": timeclock.hours_worked_ranking,
    "open_shifts": timeclock.open_shifts,
    "people_directory": blog.people_directory,
    "author_counts": blog.author_counts,
    "author_lists": blog.author_lists,
}

_REPORT_LINES_SQL = """
    SELECT 'hours_worked_ranking' AS report, employee_id AS row_id, full_name AS label,
           NULL AS ref_id, NULL AS detail, worked_us AS amount, NULL AS clock_in, row_pos
    FROM hours_worked_ranking
    UNION ALL
    SELECT 'open_shifts', employee_id, full_name, shift_id, NULL, NULL, clock_in, row_pos
    FROM open_shifts
    UNION ALL
    SELECT 'people_directory', person_id, full_name, NULL, details, NULL, NULL, NULL
    FROM people_directory
    UNION ALL
    SELECT 'author_counts', post_id, title, NULL, published_on, author_count, NULL, row_pos
    FROM author_counts
    UNION ALL
    SELECT 'author_lists', post_id, title, NULL, authors, NULL, NULL, NULL
    FROM author_lists
    UNION ALL
    SELECT 'match_credentials', person_id, full_name, attempt_id, kind, NULL, NULL, NULL
    FROM (SELECT DISTINCT attempt_id, email, passcode FROM login_attempts) AS attempt,
         LATERAL log_in(attempt.email, attempt.passcode)
"""


def register_attendance(spark: SparkSession, data_dir: str) -> None:
    """Register ``roster``, ``workers``, ``visits`` and ``attendance_rate(worker, year)``."""
    raw = RawTables(spark, data_dir)
    raw.members("worker").createOrReplaceTempView("workers")
    for table in ("roster", "visits"):
        raw[table].createOrReplaceTempView(table)
    yearly_df = attendance.count_visits(
        raw["visits"], F.year("visit_date").alias("visit_year")
    )
    yearly_df.withColumn("rate_pct", rate_pct()).createOrReplaceTempView(
        "yearly_attendance"
    )
    _create_function(spark, _ATTENDANCE_RATE_SQL)


def register_all(spark: SparkSession, data_dir: str) -> None:
    """Register all raw tables, ``requested_visits`` and the SQL functions. Evaluation is lazy.

    The functions are ``attendance_rate(worker, year)``, ``is_reader(person)``,
    ``is_shared_post(post)`` and the table function ``log_in(email, passcode)``.
    """
    raw = RawTables(spark, data_dir)
    for table in RAW_SCHEMAS:
        if table in raw:
            raw[table].createOrReplaceTempView(table)
    credentials = add_hash_column(raw["people"], "passcode", PASSCODE_HASH_COLUMN).drop(
        "passcode"
    )
    credentials.createOrReplaceTempView("credentials")
    for kind, spec in MEMBER_TABLES.items():
        raw.members(kind).createOrReplaceTempView(spec.name)
    scheduling.schedule(raw["schedule_requests"]).createOrReplaceTempView(
        "requested_visits"
    )
    register_attendance(spark, data_dir)
    for definition in (_IS_READER_SQL, _IS_SHARED_POST_SQL, _LOG_IN_SQL):
        _create_function(spark, definition)


def register_reports(
    spark: SparkSession, data_dir: str, names: Iterable[str] = REPORTS
) -> None:
    """Compute the given reports and register each by name as a view and a table function."""

    def register_report(name: str) -> None:
        REPORTS[name](spark, data_dir).createOrReplaceTempView(name)
        _create_function(spark, f"{name}() RETURNS TABLE RETURN SELECT * FROM {name}")

    run_in_parallel(spark, *[partial(register_report, name) for name in names])


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the raw tables, SQL functions and reports.

    Only the reports referenced in the statement are computed.
    """
    register_all(spark, data_dir)
    register_reports(
        spark, data_dir, REPORTS.keys() & re.findall(r"\w+", statement.lower())
    )
    return spark.sql(statement)


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the five reports and ``log_in`` through SQL and return the union of their rows."""
    return sql(spark, data_dir, _REPORT_LINES_SQL)


def attendance_by_year(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (YEAR - 1, YEAR, YEAR + 1),
) -> DataFrame:
    """Return each worker's attendance rate per year using the ``attendance_rate`` SQL function."""
    register_attendance(spark, data_dir)
    return spark.sql(
        """
        SELECT worker_id, visit_year, attendance_rate(worker_id, visit_year) AS rate_pct
        FROM (SELECT worker_id, explode(:years) AS visit_year FROM workers)
        """,
        args={"years": F.array(*map(F.lit, years))},
    )


def _create_function(spark: SparkSession, function: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
