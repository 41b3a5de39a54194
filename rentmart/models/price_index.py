"""Monthly price index with listing fixed effects.

A simple mean rises when more expensive listings enter the market. The index instead fits
``ln(price) = listing effect + month effect``. Eliminating the listing effects from the normal
equations leaves one unknown per month. Spark aggregates those equations over all listings, and a
task solves each market's linear system, whose size depends only on the number of calendar months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    isnotnull,
    log,
    size,
    struct,
)

from rentmart.functions.dates import month_start
from rentmart.sources.tables import read_table

PRICE_INDEX_SCHEMA = (
    "market string, month_start date, listings bigint, price_index double"
)


def compute_nightly_price_index(calendar: DataFrame) -> DataFrame:
    """Compute each market's monthly price index, with its earliest month as the base (100).

    The index is null for months not connected to the base month by a chain of shared listings.
    """
    histories = (
        calendar.where(isnotnull("listing_id") & isnotnull("date") & (col("price") > 0))
        .groupBy("market", "listing_id", month_start("date"))
        .agg(log(avg("price")).alias("y"))
        .groupBy("market", "listing_id")
        .agg(
            collect_list(struct("month_start", "y")).alias("months"),
            avg("y").alias("mean"),
        )
    )
    months = (
        histories.select("market", "mean", inline_outer("months"))
        .groupBy("market", "month_start")
        .agg(
            count("*").alias("listings"),
            F.sum(col("y") - col("mean")).alias("deviation"),
        )
    )
    # Listings active in the same months contribute equal weights, so group them before exploding.
    overlaps = (
        histories.where(isnotnull("mean"))
        .selectExpr("market AS of_market", "sort_array(months.month_start) AS span")
        .groupBy("of_market", "span")
        .count()
        .withColumn("month", explode("span"))
        .withColumn("other_month", explode("span"))
        .groupBy("of_market", "month", "other_month")
        .agg(F.sum(col("count") / size("span")).alias("weight"))
    )

    def solve_market_index(
        months: pd.DataFrame, overlaps: pd.DataFrame
    ) -> pd.DataFrame:
        months = months.sort_values("month_start")
        weights = overlaps.pivot(
            index="month", columns="other_month", values="weight"
        ).fillna(0)
        weights = weights.loc[months.month_start, months.month_start].to_numpy()

        connected = weights[0] > 0
        while (reachable := weights[connected].any(axis=0)).sum() > connected.sum():
            connected = reachable
        free = np.flatnonzero(connected)[1:]

        laplacian = np.diag(months.listings) - weights
        effects = np.where(connected, 0.0, np.nan)
        effects[free] = np.linalg.solve(
            laplacian[np.ix_(free, free)], months.deviation.iloc[free]
        )
        return months.drop(columns="deviation").assign(
            price_index=100 * np.exp(effects)
        )

    per_market = months.groupBy("market").cogroup(overlaps.groupBy("of_market"))
    return per_market.applyInPandas(solve_market_index, PRICE_INDEX_SCHEMA)


def run_nightly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's nightly price index, controlling for changes in the listing mix."""
    return compute_nightly_price_index(read_table(spark, data_dir, "listing_calendar"))
