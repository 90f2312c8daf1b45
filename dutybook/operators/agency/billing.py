"""Pricing, monthly statements and revenue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.catalog import VALID_PAYMENT
from dutybook.functions.wallclock import month_start
from dutybook.operators.skew import join_skewed, look_up

# Price tables with up to this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_PRICE_ROWS = 10_000
TOTAL_TYPE = "decimal(22,2)"


def done_visits(visits: DataFrame) -> DataFrame:
    """Return completed visits with a non-null ``visit_date``."""
    return visits.filter(F.col("done") & F.isnotnull("visit_date"))


def price_periods(prices: DataFrame) -> DataFrame:
    """Split overlapping validity ranges into disjoint periods in which the same prices apply.

    Each period is the half-open interval ``[period_from, period_end)``; a null ``period_end`` is
    open-ended. The effective price among its ``candidates`` has the latest ``valid_from``, with
    ties broken by the highest id. There are at most two periods per price.
    """
    valid_prices = prices.dropna(subset=["home_size", "price", "valid_from"])
    boundaries = F.explode(F.array("valid_from", F.date_add("valid_to", 1)))
    starts = (
        valid_prices.select("home_size", boundaries.alias("period_from"))
        .dropna()
        .distinct()
    )
    next_start = F.lead("period_from").over(
        Window.partitionBy("home_size").orderBy("period_from")
    )
    applicable_prices = (
        starts.withColumn("period_end", next_start)
        .join(valid_prices, "home_size")
        .filter(
            "valid_from <= period_from AND (valid_to IS NULL OR period_from <= valid_to)"
        )
    )
    periods = applicable_prices.groupBy("home_size", "period_from", "period_end").agg(
        F.count("*").cast("int").alias("candidates"),
        F.max(F.struct("valid_from", "price_id", "price")).alias("winner"),
    )
    effective_price = {
        "price_id": F.col("winner.price_id"),
        "list_price": F.col("winner.price"),
    }
    return periods.withColumns(effective_price).drop("winner")


def with_list_price(visits: DataFrame, prices: DataFrame) -> DataFrame:
    """Append ``candidates, price_id, list_price`` to rows with ``home_size`` and ``visit_date``.

    Periods don't overlap, so each visit matches at most one and no deduplication is needed.
    """
    periods = price_periods(prices).withColumnRenamed("home_size", "priced_size")
    if prices.count() <= BROADCAST_PRICE_ROWS:
        periods = F.broadcast(periods)
    in_period = F.expr(
        "home_size = priced_size AND visit_date >= period_from"
        " AND (period_end IS NULL OR visit_date < period_end)"
    )
    candidates = F.coalesce("candidates", F.lit(0)).alias("candidates")
    priced = visits.join(periods, in_period, "left")
    return priced.select(*visits.columns, candidates, "price_id", "list_price")


def visit_list_price(
    visits: DataFrame, homes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each visit's effective list price for its home size, and the amount paid above it."""
    with_home_size = look_up(visits, homes.select("home_id", "home_size"), "home_id")
    paid_diff = (F.col("paid") - F.col("list_price")).alias("paid_diff")
    return with_list_price(with_home_size, prices).select(
        "visit_id", "candidates", "price_id", "list_price", paid_diff
    )


def owner_monthly_statement(
    visits: DataFrame, homes: DataFrame, prices: DataFrame, owners: DataFrame
) -> DataFrame:
    """Aggregate completed visits, list prices, payments and balance due per owner and month."""
    home_sizes = homes.select("home_id", "owner_id", "home_size")
    owned_homes = join_skewed(
        home_sizes, owners.select("owner_id"), "owner_id", "left_semi"
    )
    priced = with_list_price(
        join_skewed(done_visits(visits), owned_homes, "home_id"), prices
    )
    monthly = priced.groupBy(
        "owner_id", month_start("visit_date").alias("month_start")
    ).agg(
        F.count("*").alias("visit_count"),
        F.count_if(F.isnull("list_price")).alias("unpriced_visits"),
        F.coalesce(F.sum("list_price"), F.lit(0)).cast(TOTAL_TYPE).alias("list_total"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL_TYPE).alias("paid_total"),
    )
    return monthly.withColumn("balance", F.col("list_total") - F.col("paid_total"))


def worker_monthly_earnings(visits: DataFrame, workers: DataFrame) -> DataFrame:
    """Aggregate completed visits, invalid payments, pay and YTD pay per worker and month."""
    payment = F.when(F.expr(VALID_PAYMENT), F.col("paid"))
    monthly = (
        done_visits(visits)
        .groupBy("worker_id", month_start("visit_date").alias("month_start"))
        .agg(
            F.count("*").alias("visit_count"),
            F.count_if(payment.isNull()).alias("bad_payments"),
            F.coalesce(F.sum(payment), F.lit(0)).cast(TOTAL_TYPE).alias("earned"),
        )
    )
    ytd_window = Window.partitionBy("worker_id", F.year("month_start")).orderBy(
        "month_start"
    )
    matched = monthly.join(workers.select("worker_id"), "worker_id", "left_semi")
    return matched.withColumn(
        "earned_year_to_date", F.sum("earned").over(ytd_window).cast(TOTAL_TYPE)
    )


def revenue_rollup(visits: DataFrame, homes: DataFrame) -> DataFrame:
    """Roll up revenue by year, city and home size; ``grain`` is the number of grouping columns.

    Visits are pre-aggregated per home and year. A home has one city and one size, so the distinct
    home count is a plain row count, or for the grand total a count of each home's first year.
    """
    yearly = (
        done_visits(visits)
        .filter(VALID_PAYMENT)
        .groupBy("home_id", F.year("visit_date").alias("visit_year"))
        .agg(F.count("*").alias("visits"), F.sum("paid").alias("paid"))
    )
    first_year = F.min("visit_year").over(Window.partitionBy("home_id"))
    enriched = yearly.withColumn("is_first", F.col("visit_year") == first_year).join(
        homes.select("home_id", "city", "home_size"), "home_id"
    )
    levels = ["visit_year", "city", "home_size"]
    grain = len(levels) - F.bit_count(F.grouping_id())
    totals = enriched.rollup(*levels).agg(
        grain.alias("grain"),
        F.sum("visits").alias("visit_count"),
        F.when(grain == 0, F.count_if("is_first"))
        .otherwise(F.count("*"))
        .alias("home_count"),
        F.sum("paid").cast(TOTAL_TYPE).alias("revenue"),
    )
    return totals.select("grain", *levels, "visit_count", "home_count", "revenue")
