"""Reports on the homes that the agency serves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutybook.functions.text import tidy
from dutybook.functions.wallclock import month_start, calendar_months_between
from dutybook.operators.agency.billing import done_visits
from dutybook.operators.components import label_components
from dutybook.operators.grouping import find_duplicate_values
from dutybook.operators.skew import join_skewed
from dutybook.operators.spelling import find_fuzzy_matches
from dutybook.sources.scratch import stage

# HyperLogLog sketches of 2^14 buckets have a standard error under one percent.
SKETCH_BITS = 14


def home_retention_cohorts(visits: DataFrame) -> DataFrame:
    """Compute monthly retention of homes, in cohorts by the month of the first completed visit."""
    served = done_visits(visits).select(
        "home_id", month_start("visit_date").alias("month")
    )
    # Partitions of both windows hold only one row per month.
    cohort_month = F.min("month").over(Window.partitionBy("home_id"))
    active = served.dropna().distinct().withColumn("cohort_month", cohort_month)
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    counts = active.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_homes")
    )
    cohort_size = F.max("active_homes").over(Window.partitionBy("cohort_month"))
    cohorts = counts.withColumn("cohort_homes", cohort_size)
    return cohorts.withColumn(
        "retained_pct", 100 * F.col("active_homes") / F.col("cohort_homes")
    )


def homes_served(visits: DataFrame, homes: DataFrame) -> DataFrame:
    """Count completed visits and approximate distinct homes per city, by month and by year.

    Yearly estimates merge the monthly sketches, so the visits are scanned only once.
    """
    cities = homes.select("home_id", "city").dropna()
    monthly = (
        join_skewed(done_visits(visits), cities, "home_id")
        .groupBy("city", month_start("visit_date").alias("month"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("home_id", SKETCH_BITS).alias("homes"),
        )
    )
    spans = F.create_map(
        F.lit("month"), F.col("month"), F.lit("year"), F.trunc("month", "year")
    )
    exploded = monthly.select("*", F.explode(spans).alias("span", "span_start"))
    return exploded.groupBy("city", "span", "span_start").agg(
        F.sum("visits").alias("visit_count"),
        F.hll_sketch_estimate(F.hll_union_agg("homes")).alias("homes_est"),
    )


def duplicate_home_groups(homes: DataFrame) -> DataFrame:
    """Group duplicate homes by transitive fuzzy match on street; other address fields must match.

    Exact duplicates after normalization are linked to the first of their group, so only distinct
    spellings are fuzzy matched.
    """
    with_address = homes.filter(
        "trim(city) <> '' AND trim(district) <> '' AND trim(house_no) <> '' AND trim(street) <> ''"
    )
    # Normalized text has no uppercase ASCII letters, so "X" is a safe separator.
    blocking_key = F.concat_ws(
        "X", *map(tidy, ("house_no", "unit_label", "district", "city"))
    )
    normalized = stage(
        with_address.select("home_id", blocking_key, tidy("street")).toDF(
            "id", "block", "text"
        )
    )
    exact_matches = find_duplicate_values(normalized, ["block", "text"], "id").select(
        "id", "first_row_id"
    )
    spellings = normalized.groupBy("block", "text").agg(F.min("id").alias("id"))
    return label_components(
        exact_matches.union(find_fuzzy_matches(spellings)), "home_id"
    )
