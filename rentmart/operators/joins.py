"""Helpers for broadcast, null-safe, skewed and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    octet_length,
    struct,
)

BROADCAST_BYTES = 16 << 20


def fits_in_memory(df: DataFrame) -> bool:
    """Return whether the estimated size of a flat DataFrame is at most ``BROADCAST_BYTES``.

    This scans the data, so materialise it first.
    """
    str_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    column_sizes = [
        coalesce(size, lit(0)).cast("long") for size in str_sizes + array_sizes
    ]
    (total_bytes,) = df.agg(
        F.sum(sum(column_sizes, lit(8 * (len(df.columns) + 1))))
    ).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows; otherwise return ``df`` unchanged."""
    return broadcast(df) if fits_in_memory(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns, treating nulls as equal like ``groupBy`` does.

    The result keeps the key columns from the left side.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate to detail rows in a way that lets Spark split skewed partitions.

    A plain join would reuse the aggregate's partitioning, and AQE handles skew only in joins that
    read both sides directly from a shuffle. The null-safe comparison partitions differently, which
    costs one small shuffle of the aggregate. Null keys still match nothing.
    """
    return join_null_safe(rows, aggregated.dropna(subset=list(keys)), keys, how)


def join_as_of(
    events: DataFrame, readings: DataFrame, key: str, event_date: str, reading_date: str
) -> DataFrame:
    """Left join each event to the latest reading for its key on or before its date.

    ``readings`` must have at most one row per key and date. Only distinct event dates are sorted
    with the readings, so window size depends on the number of dates, not the number of events.
    """
    reading_columns = [column for column in readings.columns if column != key]
    event_dates = events.select(key, event_date).distinct()
    dated_readings = readings.filter(isnotnull(reading_date)).select(
        key,
        col(reading_date).alias(event_date),
        struct(*reading_columns).alias("reading"),
    )
    is_event = isnull("reading")
    window = Window.partitionBy(key).orderBy(event_date, is_event)
    as_of_readings = (
        dated_readings.unionByName(event_dates, allowMissingColumns=True)
        .withColumn("in_force", last("reading", ignorenulls=True).over(window))
        .filter(is_event)
        .select(key, event_date, "in_force.*")
    )
    return events.join(as_of_readings, [key, event_date], "left")
