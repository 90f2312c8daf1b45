"""Jobs that report on the agency's finances and customers."""

from pyspark.sql import DataFrame, SparkSession

from dutybook.operators.agency import billing, feedback, homes
from dutybook.sources.raw import RawTables


def visit_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the list price in effect for each visit and compare it with the amount paid."""
    raw = RawTables(spark, data_dir)
    return billing.visit_list_price(raw["visits"], raw["homes"], raw["prices"])


def owner_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each home owner's monthly statement of visits, list price, payments and balance."""
    raw = RawTables(spark, data_dir)
    owners = raw.members("owner")
    return billing.owner_monthly_statement(
        raw["visits"], raw["homes"], raw["prices"], owners
    )


def worker_monthly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's monthly and year-to-date earnings."""
    raw = RawTables(spark, data_dir)
    return billing.worker_monthly_earnings(raw["visits"], raw.members("worker"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by year, city and home size, with subtotals."""
    raw = RawTables(spark, data_dir)
    return billing.revenue_rollup(raw["visits"], raw["homes"])


def home_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of homes, grouped into cohorts by first visit."""
    return homes.home_retention_cohorts(RawTables(spark, data_dir)["visits"])


def homes_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct homes served in each city per month and per year."""
    raw = RawTables(spark, data_dir)
    return homes.homes_served(raw["visits"], raw["homes"])


def duplicate_home_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate homes registered under slightly different spellings."""
    return homes.duplicate_home_groups(RawTables(spark, data_dir)["homes"])


def feedback_themes(
    spark: SparkSession,
    data_dir: str,
    themes: int | None = None,
    max_themes: int | None = None,
) -> DataFrame:
    """Extract positive and negative themes from visit feedback and count them per worker.

    If ``themes`` is omitted, the number is inferred from the data, capped at ``max_themes`` if set.
    """
    return feedback.feedback_themes(
        RawTables(spark, data_dir)["visits"], themes, max_themes
    )
