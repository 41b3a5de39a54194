"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def year_of(date: Column | str) -> Column:
    """Return the calendar year as a bigint."""
    return F.year(date).cast("long")


def month_of(date: Column | str) -> Column:
    """Return the month (1-12) as a bigint."""
    return month(date).cast("long")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(date, "month").alias("month_start")


def month_index(date: Column | str) -> Column:
    """Return a month index where consecutive months differ by 1, even across year boundaries."""
    return F.year(date) * 12 + month(date) - 1


def before_year(date: str, year: int) -> Column:
    """Express ``year(date) < year`` as a comparison that supports Parquet predicate pushdown."""
    return col(date) < datetime.date(year, 1, 1)


def in_year(date: str, year: int) -> Column:
    """Express ``year(date) = year`` as a range filter that supports Parquet predicate pushdown."""
    return col(date).between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour_index(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
