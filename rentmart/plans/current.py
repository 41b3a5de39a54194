"""The latest known state of listings and nights, on which most analyses build.

Listings and calendars are scraped repeatedly, and snapshots can conflict. This module defines
which snapshot takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull

from rentmart.operators.days import pack_daily_max, unpack_days
from rentmart.operators.duplicates import get_latest_per_key
from rentmart.schemas import LISTINGS_SCHEMA

NIGHT_KEY = ("listing_id", "date")


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest snapshot, unmodified, for each non-null listing id across all markets."""
    valid_listings = listings.filter(isnotnull("id")).selectExpr(*LISTINGS_SCHEMA.names)
    return get_latest_per_key(valid_listings, ["id"], "scraped_at")


def current_listings(listings: DataFrame) -> DataFrame:
    """Return ``get_latest_listings`` keyed by ``listing_id``, filling a null city from market."""
    latest = get_latest_listings(listings).withColumnRenamed("id", "listing_id")
    return latest.withColumn("city", coalesce("city", "market"))


def get_valid_nights(calendar: DataFrame) -> DataFrame:
    """Return the calendar rows with a non-null listing id, date and availability, adding ``state``.

    For each night, the row with the greatest ``state`` takes precedence. It orders snapshots by
    scrape time, then ranks available above blocked; it is odd for an available night.
    """
    valid_nights = calendar.filter(
        "listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL"
    )
    return valid_nights.selectExpr(
        "*", "unix_micros(scraped_at) * 2 + int(available) AS state"
    )


def get_latest_nights(calendar: DataFrame) -> DataFrame:
    """Return one row (listing_id, date, available) per night, across all markets.

    A night is available if any of its latest snapshots marks it available, and blocked otherwise.
    """
    packed = pack_daily_max(get_valid_nights(calendar), ["listing_id"], "state")
    latest = unpack_days(packed, ["listing_id"], "state")
    return latest.selectExpr(*NIGHT_KEY, "state & 1 = 1 AS available")
