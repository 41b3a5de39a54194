"""Data quality profiles that identify the issues cleansing must handle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    trim,
    when,
)

from rentmart.functions.arithmetic import sum_or_zero
from rentmart.functions.dates import month_index
from rentmart.operators.reshape import union_labelled
from rentmart.plans.cleansing import APARTMENT_KEY, merge_apartments
from rentmart.plans.housing import compute_monthly_means
from rentmart.plans.mart import compute_mart_table
from rentmart.sources.tables import read_table, read_tables

RENTAL_TABLES = ("listings", "listing_calendar", "listing_reviews")


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls and exact distinct values per market and column in a single scan."""
    columns = [
        column for column in df.columns if column not in ("market", "scraped_at")
    ]

    def build_grouping_case(template: str) -> Column:
        cases = [f"WHEN grouping({c}) = 0 THEN {template.format(c)}" for c in columns]
        return expr(f"CASE {' '.join(cases)} END")

    value_counts = df.groupingSets(
        [["market", c] for c in columns], "market", *columns
    ).agg(
        build_grouping_case("'{}'").alias("column_name"),
        build_grouping_case("{} IS NULL").alias("is_null"),
        count("*").alias("rows"),
    )
    return value_counts.groupBy("market", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(col("is_null"), col("rows"))).alias("null_rows"),
        count_if(~col("is_null")).alias("distinct_values"),
    )


def profile_staging_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each table and union the results, labelled by ``table_name``."""
    return union_labelled(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def count_duplicate_conflicts(
    df: DataFrame, keys: Sequence[str] = APARTMENT_KEY
) -> DataFrame:
    """For each non-key column, count the keys with conflicting or partially null values."""
    value_columns = [column for column in df.columns if column not in keys]
    key_flags = df.groupBy(*keys).agg(
        expr("count(*) > 1 AS duplicated"),
        *[expr(f"min({c}) != max({c}) AS conflicting_{c}") for c in value_columns],
        *[
            expr(f"count({c}) NOT IN (0, count(*)) AS partly_null_{c}")
            for c in value_columns
        ],
    )
    summary_exprs = [
        f"""struct('{c}' AS column_name,
                   count_if(duplicated) AS duplicated_keys,
                   count_if(conflicting_{c}) AS conflicting_keys,
                   count_if(partly_null_{c}) AS partly_null_keys)"""
        for c in value_columns
    ]
    return key_flags.selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def measure_cleansing_impact(apartment: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Compare each city's row count and mean price before and after merging duplicate apartments.

    ``over_a_year`` counts the merged apartments whose summed availability exceeds 365 nights.
    """
    before = apartment.groupBy("city").agg(
        count("*").alias("rows_before"), avg("price").alias("price_before")
    )
    after = cleansed.groupBy("city").agg(
        count("*").alias("rows_after"),
        avg("price").alias("price_after"),
        count_if(col("availability") > 365).alias("over_a_year"),
    )
    return before.join(after, "city", "left").fillna(0, ["rows_after", "over_a_year"])


def find_series_gaps(series: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing months between observations in each city's series.

    ``series`` maps each value column name to its long-format mart table.
    """
    observed_months = union_labelled(
        {
            value_column: compute_monthly_means(df, value_column).drop(value_column)
            for value_column, df in series.items()
        },
        "series",
    )
    window = Window.partitionBy("series", "city").orderBy("month_start")
    previous_month = lag("month_start").over(window)
    missing_months = (
        month_index("month_start") - month_index(previous_month) - 1
    ).cast("long")
    return observed_months.select(
        "series",
        "city",
        add_months(previous_month, 1).alias("first_missing"),
        add_months("month_start", -1).alias("last_missing"),
        missing_months.alias("months"),
    ).filter(col("months") > 0)


def check_neighbourhood_coverage(
    listings: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Match listing neighbourhoods to each market's reference list on trimmed, lowercased names.

    ``status`` is 'matched', 'unknown' (not in the reference list) or 'unused' (has no listings).
    """
    join_keys = ["market", "neighbourhood"]

    def normalise_neighbourhoods(df: DataFrame) -> DataFrame:
        normalised_name = lower(trim("neighbourhood"))
        return df.withColumn("neighbourhood", normalised_name).filter(
            col("neighbourhood") != ""
        )

    listing_counts = (
        normalise_neighbourhoods(listings)
        .groupBy(*join_keys)
        .agg(count("*").alias("listing_rows"), count_distinct("id").alias("listings"))
    )
    reference_names = (
        normalise_neighbourhoods(neighbourhoods)
        .select(*join_keys, lit(True).alias("is_listed"))
        .distinct()
    )
    status = (
        when(isnull("is_listed"), "unknown")
        .when(isnull("listing_rows"), "unused")
        .otherwise("matched")
    )
    return (
        listing_counts.join(reference_names, join_keys, "full")
        .withColumn("status", status)
        .drop("is_listed")
        .fillna(0)
    )


def find_listings_without_calendar(
    listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find listings dropped from the mart because they have no calendar rows in their market."""
    # Deduplicate first so each listing's collected list has at most one entry per market.
    grouped_by_listing = (
        calendar.groupBy("listing_id", "market").count().groupBy("listing_id")
    )
    calendar_markets = grouped_by_listing.agg(
        collect_list("market").alias("calendar_markets")
    )
    return (
        listings.filter(isnotnull("id"))
        .groupBy("market", col("id").alias("listing_id"))
        .agg(count("*").alias("listing_rows"))
        .join(calendar_markets, "listing_id", "left")
        .withColumn("in_other_market", isnotnull("calendar_markets"))
        .filter(
            ~col("in_other_market") | ~array_contains("calendar_markets", col("market"))
        )
        .select("market", "listing_id", "listing_rows", "in_other_market")
    )


def find_skewed_listing_keys(
    calendar: DataFrame, upper_share: float = 0.002, lower_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter listing IDs by their share of the rows with a non-null ID.

    Every ID with at least ``upper_share`` is reported, and none below ``lower_share``. Exact counts
    shuffle only one row per task and listing, so ``estimated_rows`` is exact and the threshold is
    the midpoint of the two shares.
    """
    min_share = (upper_share + lower_share) / 2
    valid_rows = calendar.filter(isnotnull("listing_id"))
    counts = valid_rows.groupBy("listing_id").agg(count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") >= min_share * col("total_rows"))


def run_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in every column of the rental tables, per market."""
    return profile_staging_tables(
        {name: read_table(spark, data_dir, name) for name in RENTAL_TABLES}
    )


def run_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns have conflicting values among the mart's duplicate apartments."""
    return count_duplicate_conflicts(compute_mart_table(spark, data_dir, "apartment"))


def run_cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging duplicate apartments changes each city's row count and mean price."""
    apartment = compute_mart_table(spark, data_dir, "apartment")
    return measure_cleansing_impact(apartment, merge_apartments(apartment))


def run_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's housing series, which exclude the city from yearly reports."""
    tables = {
        "rental": "longrent",
        "home_value": "home_value",
        "inventory": "inventory",
    }
    return find_series_gaps(
        {
            value_column: compute_mart_table(spark, data_dir, name)
            for value_column, name in tables.items()
        }
    )


def run_neighbourhood_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbourhoods that are missing from a market's reference list or have no listings."""
    return check_neighbourhood_coverage(
        *read_tables(spark, data_dir, "listings", "neighbourhoods")
    )


def run_listings_without_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings dropped from the mart because they have no matching calendar rows."""
    return find_listings_without_calendar(
        *read_tables(spark, data_dir, "listings", "listing_calendar")
    )


def run_heavy_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed listing IDs in the calendar, which may indicate many rooms sharing one ID."""
    return find_skewed_listing_keys(read_table(spark, data_dir, "listing_calendar"))
