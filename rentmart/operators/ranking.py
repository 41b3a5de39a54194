"""Ranks, running totals and exact quantiles of groups that are too large for one task.

A plain window sorts a whole group in one partition. Here the sort order is split into bands (range
buckets): rows are sorted within their band, and only per-band totals are summed across the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, log1p, signum, when

from rentmart.operators.joins import join_null_safe

BANDS_PER_LOG_UNIT = 256


def magnitude_band(value: str) -> Column:
    """Bucket a number into ordered bands about 0.4% wide; finitely many cover all doubles."""
    return floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str, band: Column
) -> DataFrame:
    """Add ``total_before``, the total weight of the group's preceding rows, and ``group_total``.

    ``order_by`` must be unique within a group, and ``band`` must be non-decreasing in ``order_by``.
    """

    def sum_preceding(partition_keys: Sequence[str], sort_key: str) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(weight).over(window), lit(0))

    banded = df.withColumn("band", band)
    band_keys = [*keys, "band"]
    offsets = (
        banded.groupBy(*band_keys)
        .agg(F.sum(weight).alias(weight))
        .select(
            *band_keys,
            sum_preceding(keys, "band").alias("band_offset"),
            F.sum(weight).over(Window.partitionBy(*keys)).alias("group_total"),
        )
    )
    return (
        join_null_safe(banded, offsets, band_keys)
        .withColumn(
            "total_before", col("band_offset") + sum_preceding(band_keys, order_by)
        )
        .drop("band", "band_offset")
    )


def cumulative_histogram(
    counts: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the cumulative counts that ``quantile`` needs.

    ``counts`` must have one ``count`` per group and distinct non-null value.
    """
    return with_running_total(counts, keys, value, "count", magnitude_band(value))


def quantile(value: str, q: float) -> Column:
    """Aggregate a ``cumulative_histogram`` to its exact, linearly interpolated quantile."""
    position = q * (col("group_total") - 1)
    lower, upper = (
        F.max(when(col("total_before") <= index, col(value).cast("double")))
        for index in (floor(position), ceil(position))
    )
    return lower + F.max(position - floor(position)) * (upper - lower)


def with_global_rank(df: DataFrame, score: Column, rank_column: str) -> DataFrame:
    """Rank all rows by a non-null score: 1 plus the number of rows with a higher score."""
    scored = df.withColumn("score", score)
    higher_count = col("group_total") - col("total_before") - col("count")
    ranks = cumulative_histogram(scored.groupBy("score").count(), [], "score").select(
        "score", (1 + higher_count).alias(rank_column)
    )
    return join_null_safe(scored, ranks, ["score"]).drop("score")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Spark applies the limit in every task before the shuffle, for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a large group is never shuffled in full
    to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)
