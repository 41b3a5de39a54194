"""Gaps-and-islands operators that collapse ordered rows into runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    unix_date,
    when,
)

from rentmart.functions.dates import hour_index


def find_consecutive_day_runs(days: DataFrame, key: str, date: str) -> DataFrame:
    """Return one row (key, first, last, length) per consecutive run of a key's distinct dates.

    Within a run, the date minus its rank is constant. Window size is bounded by the date range.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(date))
    return (
        days.withColumn("run", unix_date(date) - rank)
        .groupBy(key, "run")
        .agg(
            F.min(date).alias("first"),
            F.max(date).alias("last"),
            count("*").alias("length"),
        )
        .drop("run")
    )


def build_validity_periods(
    observations: DataFrame, key: str, timestamp: str, value: str
) -> DataFrame:
    """Build SCD type 2 rows (key, version, value, valid_from, valid_to) from runs of equal values.

    ``observations`` must have one non-null value per key and timestamp. A key may have any number
    of them, so changes are detected within each hour. The per-key window runs only over hourly
    summaries, to carry versions and end times across hour boundaries.
    """
    hour_window = Window.partitionBy(key, "hour").orderBy(timestamp)
    # "changed" is null for an hour's first row, which has to be compared with the previous hour.
    flagged = observations.withColumn("hour", hour_index(timestamp)).withColumn(
        "changed", col(value) != lag(value).over(hour_window)
    )
    run_starts = flagged.join(
        _summarise_hours(flagged, key, timestamp, value), [key, "hour"]
    ).filter(coalesce("changed", "opens_run"))
    return run_starts.select(
        key,
        (col("runs_before") + row_number().over(hour_window)).alias("version"),
        value,
        col(timestamp).alias("valid_from"),
        coalesce(lead(timestamp).over(hour_window), "next_start").alias("valid_to"),
    )


def _summarise_hours(
    flagged: DataFrame, key: str, timestamp: str, value: str
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy("hour")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("hour"))
    hourly_summary = flagged.groupBy(key, "hour").agg(
        min_by(value, timestamp).alias("first_value"),
        max_by(value, timestamp).alias("last_value"),
        F.min(timestamp).alias("first_at"),
        F.min(when(col("changed"), col(timestamp))).alias("first_change_at"),
        count_if("changed").alias("changes"),
    )
    opens_run = ~col("first_value").eqNullSafe(lag("last_value").over(key_window))
    run_count = col("changes") + col("opens_run").cast("long")
    first_start = when(col("opens_run"), col("first_at")).otherwise(
        col("first_change_at")
    )
    return hourly_summary.withColumn("opens_run", opens_run).select(
        key,
        "hour",
        "opens_run",
        coalesce(F.sum(run_count).over(preceding_window), lit(0)).alias("runs_before"),
        F.min(first_start).over(following_window).alias("next_start"),
    )
