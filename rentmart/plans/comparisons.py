"""Comparisons of short-term rentals with the long-term housing market, by location and time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    least,
    log,
    when,
)

from rentmart.functions.arithmetic import correlation, slope, spread
from rentmart.functions.dates import month_start, utc_date, year_of
from rentmart.operators.joins import join_as_of
from rentmart.plans.current import current_listings
from rentmart.plans.housing import compute_monthly_means, filter_positive_readings
from rentmart.plans.mart import compute_mart_table
from rentmart.plans.reports import report
from rentmart.sources.tables import read_table, read_tables
from rentmart.sources.workspace import checkpoint

# Minimum sample size, and minimum spread in each variable, required to report a correlation.
MIN_CORRELATION_POINTS = 3
MIN_VARIATION = 0.000001


def build_market_month_panel(
    calendar: DataFrame,
    longrent: DataFrame,
    home_value: DataFrame,
    inventory: DataFrame,
    max_nights: int = 10,
) -> DataFrame:
    """Join each market's monthly short-stay price to its city's rent, home value and inventory."""
    panel = checkpoint(
        calendar.filter(isnotnull("date") & (col("minimum_nights") <= max_nights))
        .groupBy("market", month_start("date"))
        .agg(count("*").alias("calendar_rows"), avg("price").alias("nightly_price"))
    )
    series = {"rental": longrent, "home_value": home_value, "inventory": inventory}
    # The series cover every town, but only the few markets' own cities are needed.
    markets = [row.market for row in panel.select("market").distinct().collect()]
    is_market = col("city").isin(markets)
    for metric, readings in series.items():
        means = compute_monthly_means(
            readings.filter(is_market), metric
        ).withColumnRenamed("city", "market")
        panel = panel.join(means, ["market", "month_start"], "left")
    return panel.withColumnRenamed("rental", "rent")


def compute_short_long_term_correlation(
    listings: DataFrame, calendar: DataFrame, longrent: DataFrame
) -> DataFrame:
    """Correlate mean nightly price with rent for each city, over the months that have both."""
    nightly_prices = (
        calendar.filter(isnotnull("date") & (col("price") > 0))
        .groupBy("listing_id", month_start("date"))
        .agg(F.sum("price").alias("price_sum"), count("*").alias("prices"))
        .join(current_listings(listings).select("listing_id", "city"), "listing_id")
        .groupBy("city", "month_start")
        .agg((F.sum("price_sum") / F.sum("prices")).alias("price"))
    )
    rents = compute_monthly_means(
        filter_positive_readings(longrent, "rental"), "rental"
    )
    is_meaningful = _can_correlate("price", "rental")
    return (
        nightly_prices.join(rents, ["city", "month_start"])
        .groupBy("city")
        .agg(
            count("*").alias("shared_months"),
            when(is_meaningful, correlation("price", "rental")).alias("correlation"),
        )
    )


def correlate_demand_with_rent_growth(
    listings: DataFrame, reviews: DataFrame, longrent: DataFrame
) -> DataFrame:
    """Correlate rent growth with short-stay demand growth across cities, for each year.

    A city's demand is its number of listing-days with a review, and growth is the log ratio
    between two years. A city is included if it has demand and a positive rent in both years.
    """
    demand = (
        reviews.filter(isnotnull("date"))
        .groupBy("listing_id", year_of("date").alias("year"))
        .agg(count_distinct("date").alias("days"))
        .join(current_listings(listings).select("listing_id", "city"), "listing_id")
        .groupBy("city", "year")
        .sum("days")
    )
    rent_growth = "percent_rent_increase"
    is_meaningful = _can_correlate("growth", "percent_rent_increase")
    return (
        report("rent_increase", longrent=longrent)
        .filter("rent1 > 0 AND rent2 > 0")
        .join(demand.toDF("city1", "year1", "demand1"), ["city1", "year1"])
        .join(demand.toDF("city1", "year2", "demand2"), ["city1", "year2"])
        .withColumn("growth", log(col("demand2") / col("demand1")))
        .groupBy(col("year2").alias("year"))
        .agg(
            count("*").alias("cities"),
            avg("growth").alias("avg_demand_growth"),
            avg(rent_growth).alias("avg_rent_increase"),
            when(is_meaningful, correlation("growth", rent_growth)).alias(
                "correlation"
            ),
            when(is_meaningful, slope(rent_growth, "growth")).alias("slope"),
        )
    )


def compute_breakeven_nights(listings: DataFrame, longrent: DataFrame) -> DataFrame:
    """Compute the nights a listing must sell per month to earn the rent as of its scrape date."""
    rents = (
        filter_positive_readings(longrent, "rental")
        .groupBy("city", col("date").alias("rent_date"))
        .agg(avg("rental").alias("rent"))
    )
    latest_listings = current_listings(listings).withColumn(
        "captured_on", utc_date("scraped_at")
    )
    breakeven_nights = when(col("price") > 0, col("rent") / col("price"))
    return join_as_of(
        latest_listings, rents, "city", "captured_on", "rent_date"
    ).select(
        "listing_id",
        "city",
        "price",
        "rent_date",
        "rent",
        breakeven_nights.alias("nights"),
    )


def run_market_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly panel of nightly price, rent, home value and inventory for each market."""
    compute_table = partial(compute_mart_table, spark, data_dir)
    calendar = read_table(spark, data_dir, "listing_calendar")
    return build_market_month_panel(
        calendar,
        compute_table("longrent"),
        compute_table("home_value"),
        compute_table("inventory"),
    )


def run_short_long_term_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between nightly prices and rents in each city."""
    listings, calendar = read_tables(spark, data_dir, "listings", "listing_calendar")
    return compute_short_long_term_correlation(
        listings, calendar, compute_mart_table(spark, data_dir, "longrent")
    )


def run_breakeven_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many nights a month each listing needs to match its city's long-term rent."""
    listings = read_table(spark, data_dir, "listings")
    return compute_breakeven_nights(
        listings, compute_mart_table(spark, data_dir, "longrent")
    )


def run_demand_vs_rent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation between rent growth and growth in short-stay reviews."""
    listings, reviews = read_tables(spark, data_dir, "listings", "listing_reviews")
    return correlate_demand_with_rent_growth(
        listings, reviews, compute_mart_table(spark, data_dir, "longrent")
    )


def _can_correlate(x: str, y: str) -> Column:
    return (count("*") >= MIN_CORRELATION_POINTS) & (
        least(spread(x), spread(y)) >= MIN_VARIATION
    )
