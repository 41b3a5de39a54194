"""Nightly price distributions by area, month and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count_distinct,
    grouping_id,
    isnotnull,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from rentmart.functions.arithmetic import correlation, slope, spread
from rentmart.functions.dates import month_start
from rentmart.operators.joins import join_null_safe
from rentmart.operators.ranking import cumulative_histogram, quantile
from rentmart.plans.current import current_listings
from rentmart.sources.tables import read_table, read_tables


def compute_area_price_rollup(listings: DataFrame) -> DataFrame:
    """Roll up listings, distinct hosts and mean price by area, with subtotals and a grand total.

    ``depth`` is the number of area columns that a row is grouped by, which distinguishes a
    subtotal from an area whose name is null.
    """
    levels = ["market", "neighbourhood_group", "neighbourhood"]
    depth = (len(levels) - bit_count(grouping_id())).cast("long")
    return (
        current_listings(listings)
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            avg("price").alias("avg_price"),
        )
        .select("depth", *levels, "listings", "hosts", "avg_price")
    )


def correlate_availability_with_price(listings: DataFrame) -> DataFrame:
    """Compute the correlation and slope of availability on price, per market and room type."""
    price, availability = "price", "availability_365"
    both_vary = (spread(price) > 0) & (spread(availability) > 0)
    return (
        current_listings(listings)
        .filter((col(price) > 0) & isnotnull(availability))
        .groupBy("market", "room_type")
        .agg(
            F.count("*").alias("listings"),
            avg(price).alias("avg_price"),
            avg(availability).alias("avg_availability"),
            when(both_vary, correlation(price, availability)).alias("correlation"),
            when(both_vary, slope(availability, price)).alias("slope"),
        )
    )


def compute_neighbourhood_price_spread(
    listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of nightly prices per neighbourhood.

    All statistics come from a price histogram, so individual nights are never sorted or shuffled.
    """
    area_keys = ["market", "neighbourhood"]
    price, count = col("price"), col("count")
    price_counts = (
        calendar.filter(price > 0)
        .groupBy("listing_id", "price")
        .count()
        .join(current_listings(listings).select("listing_id", *area_keys), "listing_id")
        .groupBy(*area_keys, "price")
        .agg(F.sum(count).alias("count"))
    )
    # If an area has one distinct price, use it as the mean so the standard deviation is exactly 0.
    mean = when(F.count("*") == 1, F.max(price)).otherwise(
        F.sum(count * price) / F.sum(count)
    )
    means = price_counts.groupBy(*area_keys).agg(mean.alias("mean"))
    sum_squared_deviations = F.sum(count * (price - col("mean")) ** 2)
    return (
        join_null_safe(
            cumulative_histogram(price_counts, area_keys, "price"), means, area_keys
        )
        .groupBy(*area_keys)
        .agg(
            F.sum(count).alias("priced_rows"),
            F.max("mean").alias("avg_price"),
            sqrt(try_divide(sum_squared_deviations, F.sum(count) - 1)).alias(
                "stddev_price"
            ),
            *[
                quantile("price", percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ],
        )
    )


def estimate_price_quantiles(
    calendar: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of nightly prices per market and month.

    Each estimate is an observed price, with a rank error of at most ``relative_error`` times the
    group's row count.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "price", [p / 100 for p in percentiles], round(1 / relative_error)
    )
    return (
        calendar.filter(isnotnull("date") & (col("price") > 0))
        .groupBy("market", month_start("date"))
        .agg(F.count("*").alias("priced_rows"), estimates.alias("estimates"))
        .withColumns({f"p{p}": col("estimates")[i] for i, p in enumerate(percentiles)})
        .drop("estimates")
    )


def run_area_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listings, hosts and prices by neighbourhood, neighbourhood group and market."""
    return compute_area_price_rollup(read_table(spark, data_dir, "listings"))


def run_availability_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate availability with price, per market and room type."""
    return correlate_availability_with_price(read_table(spark, data_dir, "listings"))


def run_neighbourhood_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dispersion of nightly prices within each neighbourhood."""
    return compute_neighbourhood_price_spread(
        *read_tables(spark, data_dir, "listings", "listing_calendar")
    )


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of nightly prices per market and month."""
    return estimate_price_quantiles(read_table(spark, data_dir, "listing_calendar"))
