"""Short-term rental supply metrics: room types, availability, stay limits and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    pmod,
    trim,
    trunc,
    try_divide,
    when,
)

from rentmart.functions.arithmetic import share_of, sum_or_zero
from rentmart.operators.days import day_block, day_mask
from rentmart.plans.current import current_listings
from rentmart.sources.tables import read_table, read_tables

# Room types, keyed by output column name.
ROOM_TYPES = {
    "entire_home": "Entire home",
    "private_room": "Private room",
    "shared_room": "Shared room",
    "hotel_room": "Hotel room",
}


def compute_availability_histogram(
    listings: DataFrame, band_width: int = 30
) -> DataFrame:
    """Count listings per market and yearly availability band; nulls form a separate band."""
    band_start = col("availability_365") - pmod("availability_365", lit(band_width))
    band_counts = (
        current_listings(listings)
        .groupBy("market", band_start.alias("band_start"))
        .agg(count("*").alias("listings"))
    )
    market_totals = band_counts.groupBy("market").agg(F.sum("listings").alias("total"))
    share = col("listings") / col("total")
    return (
        band_counts.join(market_totals, "market")
        .withColumn("share", share)
        .drop("total")
    )


def compute_room_type_mix(listings: DataFrame) -> DataFrame:
    """Compute each city's share of listings per room type.

    Matching ignores case and surrounding spaces. Unrecognised types are reported as ``other``.
    """
    room_type = coalesce(lower(trim("room_type")), lit(""))
    known_types = {column: name.lower() for column, name in ROOM_TYPES.items()}
    return (
        current_listings(listings)
        .groupBy("city")
        .agg(
            count("*").alias("listings"),
            *[
                share_of(room_type == name).alias(column)
                for column, name in known_types.items()
            ],
            share_of(~room_type.isin(*known_types.values())).alias("other"),
        )
    )


def multi_year_stay_offers(calendar: DataFrame, above_nights: int = 1095) -> DataFrame:
    """Count the listings per market whose maximum stay ever or always exceeds a limit."""
    return (
        calendar.filter(isnotnull("listing_id"))
        .groupBy("market", "listing_id")
        .agg(
            F.min("maximum_nights").alias("shortest"),
            F.max("maximum_nights").alias("longest"),
        )
        .groupBy("market")
        .agg(
            count("*").alias("listings"),
            count_if(col("longest") > above_nights).alias("ever_multi_year"),
            count_if(col("shortest") > above_nights).alias("always_multi_year"),
            F.max("longest").alias("longest_stay"),
        )
    )


def estimate_active_listings(
    calendar: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate each market's distinct listings with an available night per day, month and year.

    The calendar is read once into daily HyperLogLog sketches, which merge into months and years.
    The standard error is about 1.04 / sqrt(2 ** precision_bits): 0.8% by default.
    """
    sketch = hll_sketch_agg("listing_id", precision_bits)
    daily_sketches = (
        calendar.filter(col("available") & isnotnull("listing_id") & isnotnull("date"))
        .groupBy("market", col("date").alias("day"))
        .agg(count("*").alias("rows"), sketch.alias("ids"))
    )
    return (
        daily_sketches.withColumns(
            {grain: trunc("day", grain) for grain in ("month", "year")}
        )
        .unpivot(
            ["market", "rows", "ids"], ["day", "month", "year"], "grain", "period_start"
        )
        .groupBy("market", "grain", "period_start")
        .agg(
            F.sum("rows").alias("available_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("listings"),
        )
    )


def compute_review_effect(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute mean price and availability by market, stay length and number of review days.

    ``review_band`` is the band's lower bound: 0, 1, 10 or 100 distinct days with a review.
    """
    review_days = reviews.groupBy("listing_id").agg(
        count_distinct("date").alias("days")
    )
    nights = col("minimum_nights")
    days = col("days")
    stay_category = (
        when(nights.isNull(), "unknown")
        .when(nights < 10, "short")
        .when(nights > 90, "long")
        .otherwise("medium")
    )
    band = when(days >= 100, 100).when(days >= 10, 10).when(days >= 1, 1).otherwise(0)
    return (
        current_listings(listings)
        .join(review_days, "listing_id", "left")
        .groupBy(
            "market",
            stay_category.alias("stay"),
            band.cast("long").alias("review_band"),
        )
        .agg(
            count("*").alias("listings"),
            avg("price").alias("avg_price"),
            avg("availability_365").alias("avg_availability"),
        )
    )


def summarise_listing_activity(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per listing with its calendar and review activity.

    ``review_gap`` is the reported review count minus the number of rows in ``reviews``.
    """
    calendar_stats = (
        calendar.groupBy("listing_id", day_block("date"))
        .agg(
            day_mask("date").alias("days"),
            F.sum("price").alias("price_sum"),
            count("price").alias("prices"),
        )
        .groupBy("listing_id")
        .agg(
            sum_or_zero(bit_count("days")).alias("calendar_days"),
            try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_calendar_price"),
        )
    )
    review_stats = reviews.groupBy("listing_id").agg(
        count("*").alias("review_rows"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )
    return (
        current_listings(listings)
        .select("listing_id", "market", "host_id", "number_of_reviews")
        .join(calendar_stats, "listing_id", "left")
        .join(review_stats, "listing_id", "left")
        .fillna(0, ["calendar_days", "review_rows"])
        .withColumn("review_gap", col("number_of_reviews") - col("review_rows"))
        .drop("number_of_reviews")
    )


def run_availability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how yearly availability is distributed in each market, in bands of 30 nights."""
    return compute_availability_histogram(read_table(spark, data_dir, "listings"))


def run_room_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cities by their shares of each room type."""
    return compute_room_type_mix(read_table(spark, data_dir, "listings"))


def run_multi_year_stay_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's listings that allow stays of more than three years."""
    return multi_year_stay_offers(read_table(spark, data_dir, "listing_calendar"))


def run_approx_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of available listings in each market per day, month and year."""
    return estimate_active_listings(read_table(spark, data_dir, "listing_calendar"))


def run_review_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price and availability by stay length and review activity."""
    return compute_review_effect(
        *read_tables(spark, data_dir, "listings", "listing_reviews")
    )


def run_listing_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to its calendar and review stats, exposing review count mismatches."""
    tables = read_tables(
        spark, data_dir, "listings", "listing_calendar", "listing_reviews"
    )
    return summarise_listing_activity(*tables)
