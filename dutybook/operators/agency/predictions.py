"""Forecasts for planning. Each model is fitted in closed form from one aggregate of the visits."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import stage

# Pseudo-counts that smooth the worker and weekday miss rates toward the overall rate.
WORKER_PRIOR_VISITS = 10
WEEKDAY_PRIOR_VISITS = 200

# Half-life of the exponential decay used to estimate a city's demand level.
LEVEL_HALF_LIFE_WEEKS = 4
# Relative weight of weeks that are an odd number of weeks before the forecast week.
OFF_WEEK_WEIGHT = 0.25
# Growth is measured between the two latest periods of this length.
GROWTH_PERIOD_WEEKS = 26
# Fraction of the measured growth that is expected to continue.
GROWTH_DAMPING = 0.5


def no_show_risk(visits: DataFrame, train_before: date) -> DataFrame:
    """Predict ``miss_prob`` for visits on or after ``train_before``, trained on earlier outcomes.

    The odds of a miss are the weekday's odds times the ratio of the worker's observed odds to
    those expected from their weekdays. Both are smoothed toward the overall rate when data is
    sparse, so an unseen worker gets the weekday's risk.
    """
    weekday = F.weekday("visit_date")
    history = visits.filter((F.col("visit_date") < train_before) & F.isnotnull("done"))
    missed = ~F.col("done")
    counts = (
        history.groupBy(weekday.alias("day"))
        .agg(F.count_if(missed), F.count("*"))
        .collect()
    )
    base_rate = (sum(misses for _, misses, _ in counts) + 0.5) / (
        sum(n for *_, n in counts) + 1
    )
    miss_rates = {
        day: (misses + WEEKDAY_PRIOR_VISITS * base_rate) / (n + WEEKDAY_PRIOR_VISITS)
        for day, misses, n in counts
    }
    day_risk = F.lit([miss_rates.get(day, base_rate) for day in range(7)])[weekday]

    def compute_odds(misses: Column) -> Column:
        attended = F.count("*") - misses + WORKER_PRIOR_VISITS * (1 - base_rate)
        return (misses + WORKER_PRIOR_VISITS * base_rate) / attended

    odds_ratio = compute_odds(F.count_if(missed)) / compute_odds(F.sum(day_risk))
    worker_ratios = history.groupBy("worker_id").agg(odds_ratio.alias("odds_ratio"))

    scored = look_up(
        visits.filter(F.col("visit_date") >= train_before), worker_ratios, "worker_id"
    )
    visit_odds = day_risk / (1 - day_risk) * F.coalesce("odds_ratio", F.lit(1.0))
    return scored.select("visit_id", (visit_odds / (1 + visit_odds)).alias("miss_prob"))


def demand_forecast(
    visits: DataFrame, homes: DataFrame, first_week: date, weeks: int = 8
) -> DataFrame:
    """Forecast ``expected_visits`` per city for ``weeks`` weeks starting at ``first_week``.

    A city's level is a weighted average of its earlier weekly demand. The weights favor recent
    weeks and, since many homes book fortnightly, those an even number of weeks away. Individual
    cities are too noisy to estimate a trend, so the level grows at the damped agency-wide rate.
    """
    history = visits.filter(F.col("visit_date") < first_week)
    with_city = join_skewed(
        history, homes.select("home_id", "city").dropna(), "home_id"
    )
    weeks_ago = F.floor((F.datediff(F.lit(first_week), "visit_date") - 1) / 7)
    demand = stage(with_city.groupBy("city", weeks_ago.alias("age")).count())

    # Safe to collect: one row per week.
    totals = dict(demand.groupBy("age").sum("count").collect())
    ages = range(max(totals, default=0) + 1)
    growth = _weekly_growth(totals) if len(ages) >= 2 * GROWTH_PERIOD_WEEKS else 0.0

    def forecast(week: int) -> Column:
        weights = [_recency_weight(age + 1 + week) for age in ages]
        lead_time = fmean(ages, weights) + 1 + week
        level = F.sum(F.col("count") * _recency_weight(F.col("age") + 1 + week)) / sum(
            weights
        )
        return F.struct(
            F.lit(first_week + timedelta(weeks=week)).alias("week_start"),
            (level * max(0.0, 1 + growth * lead_time)).alias("expected_visits"),
        )

    forecasts = demand.groupBy("city").agg(
        F.array(*map(forecast, range(weeks))).alias("weeks")
    )
    return forecasts.select("city", F.inline("weeks"))


def _recency_weight(lag_weeks: int | Column) -> float | Column:
    """Return the weight of an observation ``lag_weeks`` before the forecast week."""
    return 0.5 ** (lag_weeks / LEVEL_HALF_LIFE_WEEKS) * OFF_WEEK_WEIGHT ** (
        lag_weeks % 2
    )


def _weekly_growth(totals: dict[int, int]) -> float:
    """Return the damped weekly growth rate, given total visit counts keyed by age in weeks."""
    period = GROWTH_PERIOD_WEEKS
    recent = sum(totals.get(age, 0) for age in range(period))
    earlier = sum(totals.get(age + period, 0) for age in range(period))
    if not (recent and earlier):
        return 0.0
    return GROWTH_DAMPING * (recent - earlier) / max(recent, earlier) / period
