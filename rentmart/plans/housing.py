"""Trend analyses of the mart's long-term housing time series.

All windows run over one row per city and date, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from rentmart.functions.arithmetic import percent_change
from rentmart.functions.dates import before_year, month_index, month_start, year_of
from rentmart.operators.ranking import with_global_rank
from rentmart.plans.mart import compute_mart_table

# Round percentages to this precision so floating-point summation order can't affect comparisons.
PERCENT_DECIMALS = 6


def filter_positive_readings(series: DataFrame, value: str) -> DataFrame:
    """Keep rows with a non-null date and a positive value, as rents and home values must be > 0."""
    return series.filter(isnotnull("date") & (col(value) > 0))


def compute_monthly_means(series: DataFrame, value: str) -> DataFrame:
    """Average the ``value`` column by city and month, ignoring null dates and values."""
    return (
        series.filter(isnotnull("date") & isnotnull(value))
        .groupBy("city", month_start("date"))
        .agg(avg(value).alias(value))
    )


def compute_yearly_means(series: DataFrame, value: str) -> DataFrame:
    """Average the ``value`` column by city and year."""
    return series.groupBy("city", year_of("date").alias("year")).agg(
        avg(value).alias(value)
    )


def compute_monthly_inventory_changes(
    inventory: DataFrame, threshold_percent: float = 10
) -> DataFrame:
    """Compute month-over-month inventory change per city, omitting months that follow a gap."""
    previous_month_window = _build_month_range_window(-1, -1)
    change = percent_change(col("previous_inventory"), col("inventory"))
    is_swing = coalesce(
        F.abs(F.round(change, PERCENT_DECIMALS)) > threshold_percent, lit(False)
    )
    return (
        compute_monthly_means(inventory, "inventory")
        .withColumn(
            "previous_inventory", F.max("inventory").over(previous_month_window)
        )
        .filter(isnotnull("previous_inventory"))
        .withColumns({"percent_change": change, "is_swing": is_swing})
    )


def compute_home_value_drawdown(home_values: DataFrame) -> DataFrame:
    """Compute each city's maximum drawdown, breaking ties by the earliest peak and trough dates."""
    value = col("value")
    cumulative_window = Window.partitionBy("city").orderBy("date")
    # Minimising (-value, date) selects the maximum value at its earliest date.
    running_peak = F.min(struct(-value, "date", value)).over(cumulative_window)
    drawdown_percent = 100 * (col("peak.value") - value) / col("peak.value")
    drawdown = struct(
        drawdown_percent.alias("max_fall_percent"),
        col("peak.date").alias("peak_date"),
        col("date").alias("trough_date"),
    )
    return (
        filter_positive_readings(home_values, "home_value")
        .groupBy("city", "date")
        .agg(avg("home_value").alias("value"))
        .withColumn("peak", running_peak)
        .groupBy("city")
        .agg(min_by(drawdown, struct(-drawdown_percent, "date")).alias("deepest"))
        .select("city", "deepest.*")
    )


def compute_home_value_moving_average(
    home_values: DataFrame, months: int = 60
) -> DataFrame:
    """Compare each month's home value with its trailing average over ``months`` calendar months."""
    trailing_window = _build_month_range_window(1 - months, 0)
    return (
        compute_monthly_means(
            filter_positive_readings(home_values, "home_value"), "home_value"
        )
        .withColumns(
            {
                "months_covered": count("*").over(trailing_window),
                "trailing_value": avg("home_value").over(trailing_window),
            }
        )
        .withColumn("value_ratio", col("home_value") / col("trailing_value"))
    )


def rank_cities_by_rent_growth(rents: DataFrame, cutoff_year: int = 2021) -> DataFrame:
    """Rank cities by compound annual growth rate (CAGR) of rent from their first to last year."""
    valid_rents = filter_positive_readings(rents, "rental").filter(
        before_year("date", cutoff_year)
    )
    endpoints = (
        compute_yearly_means(valid_rents, "rental")
        .groupBy("city")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("rental", "year").alias("first_rent"),
            max_by("rental", "year").alias("last_rent"),
        )
    )
    elapsed_years = col("last_year") - col("first_year")
    growth_factor = F.pow(
        col("last_rent") / col("first_rent"), try_divide(lit(1), elapsed_years)
    )
    growth = endpoints.filter(elapsed_years > 0).withColumn(
        "growth_percent", 100 * (growth_factor - 1)
    )
    return with_global_rank(
        growth, F.round("growth_percent", PERCENT_DECIMALS), "growth_rank"
    )


def compute_price_to_rent_ratio(home_values: DataFrame, rents: DataFrame) -> DataFrame:
    """Compute the ratio of mean home value to annual long-term rent per city and year."""
    yearly_values, yearly_rents = (
        compute_yearly_means(filter_positive_readings(series, value), value)
        for series, value in ((home_values, "home_value"), (rents, "rental"))
    )
    ratio = col("home_value") / (12 * col("rental"))
    return yearly_values.join(yearly_rents, ["city", "year"]).withColumn(
        "years_of_rent", ratio
    )


def run_inventory_monthly_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a city's for-sale inventory changed by more than ten percent."""
    return compute_monthly_inventory_changes(
        compute_mart_table(spark, data_dir, "inventory")
    )


def run_home_value_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's maximum home value drawdown, to test whether values only rise."""
    return compute_home_value_drawdown(
        compute_mart_table(spark, data_dir, "home_value")
    )


def run_trailing_home_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly home value with its five-year moving average."""
    return compute_home_value_moving_average(
        compute_mart_table(spark, data_dir, "home_value")
    )


def run_rent_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by compound annual rent growth."""
    return rank_cities_by_rent_growth(compute_mart_table(spark, data_dir, "longrent"))


def run_price_to_rent_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price-to-rent ratio per city and year."""
    series = [
        compute_mart_table(spark, data_dir, name) for name in ("home_value", "longrent")
    ]
    return compute_price_to_rent_ratio(*series)


def _build_month_range_window(start: int, end: int) -> WindowSpec:
    """Build a per-city window over calendar-month offsets ``start`` to ``end``, allowing gaps."""
    return (
        Window.partitionBy("city")
        .orderBy(month_index("month_start"))
        .rangeBetween(start, end)
    )
