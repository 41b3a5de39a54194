"""Demand metrics from the calendar, using blocked nights as a proxy for bookings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    when,
)

from rentmart.functions.dates import month_start, utc_date
from rentmart.operators.days import (
    merge_packed,
    pack_daily_max,
    lag_packed,
    unpack_days,
)
from rentmart.operators.ranking import top_per_group
from rentmart.operators.runs import find_consecutive_day_runs
from rentmart.plans.current import current_listings, get_latest_nights, get_valid_nights
from rentmart.sources.tables import read_table, read_tables


def calendar_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the percentage of blocked nights per city and month, using their latest state."""
    listing_months = (
        get_latest_nights(calendar)
        .groupBy("listing_id", month_start("date"))
        .agg(count("*").alias("nights"), count_if(~col("available")).alias("blocked"))
    )
    return (
        listing_months.join(
            current_listings(listings).select("listing_id", "city"), "listing_id"
        )
        .groupBy("city", "month_start")
        .agg(
            count("*").alias("listings"),
            F.sum("nights").alias("nights"),
            F.sum("blocked").alias("blocked_nights"),
            (100 * F.sum("blocked") / F.sum("nights")).alias("occupancy_percent"),
        )
    )


def find_blocked_periods(calendar: DataFrame) -> DataFrame:
    """Find each listing's runs of consecutive blocked nights. A missing date ends a run."""
    blocked_nights = get_latest_nights(calendar).filter(~col("available"))
    runs = find_consecutive_day_runs(blocked_nights, "listing_id", "date")
    return runs.toDF("listing_id", "first_night", "last_night", "nights")


def compute_booking_lead_times(calendar: DataFrame) -> DataFrame:
    """Compute lead times for each available-to-blocked transition between consecutive snapshots.

    The booking was made between ``last_open_at`` and ``blocked_at``, so its lead time is at least
    ``lead_days`` and at most ``max_lead_days``. Snapshots are compared as packed arrays, and only
    the bookings are unpacked.
    """
    snapshots = pack_daily_max(
        get_valid_nights(calendar), ["listing_id", "scraped_at"], "state"
    )
    open_at_if_booked = "(now, before) -> if(now & 1 = 0 AND before & 1 = 1, shiftright(before, 1), NULL)"
    bookings = (
        snapshots.withColumn(
            "earlier", lag_packed(["listing_id"], "state", "scraped_at")
        )
        .filter(array_max("earlier").isNotNull())
        .withColumn("open_at", expr(f"zip_with(state, earlier, {open_at_if_booked})"))
    )
    last_open_at = timestamp_micros("open_at")
    return unpack_days(bookings, ["listing_id", "scraped_at"], "open_at").select(
        "listing_id",
        "date",
        last_open_at.alias("last_open_at"),
        col("scraped_at").alias("blocked_at"),
        datediff("date", utc_date("scraped_at")).cast("long").alias("lead_days"),
        datediff("date", utc_date(last_open_at)).cast("long").alias("max_lead_days"),
    )


def get_blocked_night_prices(calendar: DataFrame) -> DataFrame:
    """Return (listing_id, date, price) per blocked night: its max latest price, or 0 if null."""
    # Sentinels break ties between snapshots with the same timestamp: available > any price > null.
    encoded_price = when(col("available"), math.inf).otherwise(
        coalesce("price", lit(-math.inf))
    )
    encoded_nights = get_valid_nights(calendar).withColumn("price", encoded_price)
    snapshots = pack_daily_max(encoded_nights, ["listing_id", "scraped_at"], "price")
    latest_prices = merge_packed(snapshots, ["listing_id"], "price", as_of="scraped_at")
    nights = unpack_days(latest_prices, ["listing_id"], "price")
    return nights.filter(col("price") < math.inf).replace(-math.inf, 0.0, "price")


def get_top_hosts_by_revenue(
    listings: DataFrame, calendar: DataFrame, k: int = 10
) -> DataFrame:
    """Return each market's top ``k`` hosts by revenue from blocked nights at their latest price."""
    listing_revenue = (
        get_blocked_night_prices(calendar)
        .groupBy("listing_id")
        .agg(count("*").alias("nights"), F.sum("price").alias("worth"))
    )
    listings_with_host = current_listings(listings).filter(isnotnull("host_id"))
    host_revenue = (
        listing_revenue.join(listings_with_host, "listing_id")
        .groupBy("market", "host_id")
        .agg(
            count("*").alias("listings"),
            F.sum("nights").alias("blocked_nights"),
            F.sum("worth").alias("revenue"),
        )
    )
    top_hosts = top_per_group(
        host_revenue, ["market"], [F.round("revenue", 2).desc(), "host_id"], k
    )
    host_rank = col("rank").cast("long").alias("host_rank")
    return top_hosts.select(
        "market", host_rank, "host_id", "listings", "blocked_nights", "revenue"
    )


def run_calendar_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly occupancy from the calendar."""
    return calendar_occupancy(
        *read_tables(spark, data_dir, "listings", "listing_calendar")
    )


def run_blocked_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's periods of consecutive blocked nights."""
    return find_blocked_periods(read_table(spark, data_dir, "listing_calendar"))


def run_booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking lead times for nights that change from available to blocked."""
    return compute_booking_lead_times(read_table(spark, data_dir, "listing_calendar"))


def run_top_hosts_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's ten hosts with the highest estimated revenue."""
    return get_top_hosts_by_revenue(
        *read_tables(spark, data_dir, "listings", "listing_calendar")
    )
