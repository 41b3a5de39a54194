"""Exploratory queries on the staged data, before any modelling. Duplicate rows are included.

Yearly and monthly comparisons aggregate each table before joining. Joining the raw rows would
give the same means but produce a Cartesian product within each period.
Rankings break ties on the group key, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, month

from rentmart.functions.dates import before_year, in_year, month_of, year_of
from rentmart.sources.tables import read_table, read_tables

PERIODS = {"year": year_of, "month": month_of}


def compute_period_means(period: str, df: DataFrame, **columns: str) -> DataFrame:
    """Average ``columns`` (``alias=column``) by year or month of year, skipping null dates."""
    return (
        df.filter(isnotnull("date"))
        .groupBy(PERIODS[period]("date").alias(period))
        .agg(*[avg(column).alias(name) for name, column in columns.items()])
    )


def room_type_counts(
    listings: DataFrame, market: str = "Austin", min_price: float = 20, k: int = 5
) -> DataFrame:
    """Count listings priced at least ``min_price`` per neighbourhood and room type; limit ``k``."""
    return (
        listings.filter((col("market") == market) & (col("price") >= min_price))
        .groupBy("neighbourhood", "room_type")
        .agg(count("room_type").alias("counting"))
        .select("counting", "room_type", "neighbourhood")
        .orderBy("neighbourhood", "room_type")
        .limit(k)
    )


def hotel_reviews(
    listings: DataFrame,
    market: str = "Austin",
    room_type: str = "Hotel room",
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` neighbourhoods with the fewest total reviews for ``room_type``."""
    return (
        listings.filter((col("market") == market) & (col("room_type") == room_type))
        .groupBy("neighbourhood")
        .agg(F.sum("number_of_reviews").alias("total_reviews"))
        .select("total_reviews", "neighbourhood")
        .orderBy("total_reviews", "neighbourhood")
        .limit(k)
    )


def vacant_nights(
    listings: DataFrame, calendar: DataFrame, market: str = "Austin", k: int = 5
) -> DataFrame:
    """Return the top ``k`` neighbourhoods by number of (listing row, available night) pairs.

    Counts both sides per listing and multiplies the counts to avoid a many-to-many join.
    """
    in_market = col("market") == market
    available_nights = (
        calendar.filter(in_market & col("available"))
        .groupBy(col("listing_id").alias("id"))
        .agg(count("*").alias("nights"))
    )
    snapshot_counts = listings.filter(in_market).groupBy("id", "neighbourhood").count()
    return (
        snapshot_counts.join(available_nights, "id")
        .groupBy("neighbourhood")
        .agg(F.sum(col("count") * col("nights")).alias("total_unoccupied"))
        .select("total_unoccupied", "neighbourhood")
        .orderBy(desc("total_unoccupied"), "neighbourhood")
        .limit(k)
    )


def medium_stay_monthly_price(
    calendar: DataFrame, market: str = "Austin", min_nights: int = 14, k: int = 12
) -> DataFrame:
    """Return the top ``k`` months of the year by mean price for minimum stays >= ``min_nights``."""
    return (
        calendar.filter(
            (col("market") == market) & (col("minimum_nights") >= min_nights)
        )
        .groupBy(month_of("date").alias("month"))
        .agg(avg("price").alias("avg_price"))
        .select("avg_price", "month")
        .orderBy(desc("avg_price"), "month")
        .limit(k)
    )


def neighbourhood_price_range(
    listings: DataFrame, market: str = "Austin", min_price: float = 10, k: int = 10
) -> DataFrame:
    """Return the top ``k`` neighbourhoods by max price that have no price below ``min_price``."""
    return (
        listings.filter(col("market") == market)
        .groupBy("neighbourhood")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("price").alias("avg_price"),
        )
        .filter(col("min_price") >= min_price)
        .select("min_price", "max_price", "avg_price", "neighbourhood")
        .orderBy(desc("max_price"), "neighbourhood")
        .limit(k)
    )


def yearly_value_vs_inventory(
    home_values: DataFrame,
    inventory: DataFrame,
    market: str = "Austin",
    cutoff_year: int = 2021,
) -> DataFrame:
    """Return yearly mean home value and inventory before ``cutoff_year``, lowest value first."""
    market_col = market.lower()
    is_before_cutoff = before_year("date", cutoff_year)
    return (
        compute_period_means(
            "year", home_values.filter(is_before_cutoff), avg_home_value=market_col
        )
        .join(
            compute_period_means(
                "year", inventory.filter(is_before_cutoff), avg_inventory=market_col
            ),
            "year",
        )
        .select("avg_home_value", "avg_inventory", "year")
        .orderBy("avg_home_value", "year")
    )


def yearly_rent_vs_inventory(
    rents: DataFrame, inventory: DataFrame, cutoff_year: int = 2021, k: int = 5
) -> DataFrame:
    """Compare mean national and market rents with inventory for the first ``k`` common years."""
    rent_cols = {"us": "usa", "atx": "austin", "bos": "boston", "la": "la"}
    inventory_cols = {"inv_aus": "austin", "inv_bos": "boston", "inv_la": "la"}
    is_before_cutoff = before_year("date", cutoff_year)
    return (
        compute_period_means("year", rents.filter(is_before_cutoff), **rent_cols)
        .join(
            compute_period_means(
                "year", inventory.filter(is_before_cutoff), **inventory_cols
            ),
            "year",
        )
        .select(*rent_cols, *inventory_cols, "year")
        .orderBy("year")
        .limit(k)
    )


def monthly_value_vs_rent(
    rents: DataFrame,
    home_values: DataFrame,
    market: str = "Austin",
    year: int = 2020,
    k: int = 10,
    align_years: bool = False,
) -> DataFrame:
    """Return the top ``k`` months of ``year`` by mean rent, with each month's mean home value.

    Home values are averaged over all years, or only over ``year`` if ``align_years`` is set.
    """
    if align_years:
        home_values = home_values.filter(in_year("date", year))
    return (
        compute_period_means(
            "month", rents.filter(in_year("date", year)), avg_rent=market.lower()
        )
        .join(
            compute_period_means("month", home_values, avg_home=market.lower()), "month"
        )
        .select("avg_home", "avg_rent", "month")
        .orderBy(desc("avg_rent"), "month")
        .limit(k)
    )


def yearly_value_vs_short_stay(
    home_values: DataFrame,
    calendar: DataFrame,
    market: str = "Austin",
    max_nights: int = 10,
    k: int = 10,
    align_years: bool = False,
) -> DataFrame:
    """Return the ``k`` years with the lowest mean short-stay price, along with mean home value.

    Home values are averaged over all time, or over the matching year if ``align_years`` is set.
    """
    is_short_stay = (col("market") == market) & (col("minimum_nights") <= max_nights)
    prices = compute_period_means("year", calendar.filter(is_short_stay), price="price")
    if align_years:
        yearly_means = prices.join(
            compute_period_means("year", home_values, avg_home_value=market.lower()),
            "year",
        )
    else:
        overall_mean = home_values.agg(avg(market.lower())).scalar()
        yearly_means = prices.filter(home_values.exists()).withColumn(
            "avg_home_value", overall_mean
        )
    return (
        yearly_means.select("avg_home_value", "price", "year")
        .orderBy("price", "year")
        .limit(k)
    )


def summer_rent_vs_nightly(
    rents: DataFrame,
    calendar: DataFrame,
    market: str = "Austin",
    months: Sequence[int] = (6, 7, 8),
) -> DataFrame:
    """Return mean long-term rent and nightly price for ``months`` across years, sorted by rent."""
    in_season = month("date").isin(*months)
    nights = calendar.filter(in_season & (col("market") == market))
    return (
        compute_period_means("month", rents.filter(in_season), lt_rent=market.lower())
        .join(compute_period_means("month", nights, nightly_price="price"), "month")
        .select("lt_rent", "nightly_price", "month")
        .orderBy("lt_rent", "month")
    )


def get_bookable_listings(
    listings: DataFrame, calendar: DataFrame, months: Sequence[int] = (6, 7, 8)
) -> DataFrame:
    """Return the listing rows whose ID has an available night in ``months``, in any market."""
    available_nights = calendar.filter(col("available") & month("date").isin(*months))
    listing_rows = listings.selectExpr(
        "id AS listing_id", "market", "host_id", "room_type", "price"
    )
    return listing_rows.join(
        available_nights.select("listing_id").distinct(), "listing_id", "left_semi"
    )


def run_room_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Austin listings priced at least 20 per neighbourhood and room type; limit five."""
    return room_type_counts(read_table(spark, data_dir, "listings"))


def run_hotel_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five Austin neighbourhoods with the fewest hotel room reviews."""
    return hotel_reviews(read_table(spark, data_dir, "listings"))


def run_vacant_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five Austin neighbourhoods with the most available nights."""
    return vacant_nights(*read_tables(spark, data_dir, "listings", "listing_calendar"))


def run_medium_stay_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by Austin's mean nightly price for minimum stays of two weeks or more."""
    return medium_stay_monthly_price(read_table(spark, data_dir, "listing_calendar"))


def run_neighbourhood_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price ranges for the top ten Austin neighbourhoods by maximum price."""
    return neighbourhood_price_range(read_table(spark, data_dir, "listings"))


def run_yearly_value_vs_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Austin's home value with its for-sale inventory for each year before 2021."""
    tables = read_tables(spark, data_dir, "home_value_series", "inventory_series")
    return yearly_value_vs_inventory(*tables)


def run_yearly_rent_vs_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rent with for-sale inventory in every market for the five earliest years."""
    tables = read_tables(spark, data_dir, "rent_series", "inventory_series")
    return yearly_rent_vs_inventory(*tables)


def run_monthly_value_vs_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Austin's ten highest-rent months of 2020 with monthly home values across all years."""
    return monthly_value_vs_rent(
        *read_tables(spark, data_dir, "rent_series", "home_value_series")
    )


def run_yearly_value_vs_short_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Austin's yearly short-stay price with its all-time mean home value."""
    tables = read_tables(spark, data_dir, "home_value_series", "listing_calendar")
    return yearly_value_vs_short_stay(*tables)


def run_monthly_value_vs_rent_same_year(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return Austin's ten highest-rent months of 2020 with monthly home values for that year."""
    tables = read_tables(spark, data_dir, "rent_series", "home_value_series")
    return monthly_value_vs_rent(*tables, align_years=True)


def run_yearly_value_vs_short_stay_same_year(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare Austin's yearly short-stay price with the same year's mean home value."""
    tables = read_tables(spark, data_dir, "home_value_series", "listing_calendar")
    return yearly_value_vs_short_stay(*tables, align_years=True)


def run_summer_rent_vs_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Austin's long-term rent with its nightly price in June, July and August."""
    return summer_rent_vs_nightly(
        *read_tables(spark, data_dir, "rent_series", "listing_calendar")
    )


def run_bookable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows with at least one available summer night."""
    return get_bookable_listings(
        *read_tables(spark, data_dir, "listings", "listing_calendar")
    )
