"""Long-term rent forecasting."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
)

from rentmart.functions.arithmetic import slope
from rentmart.functions.dates import month_index
from rentmart.plans.housing import compute_monthly_means, filter_positive_readings
from rentmart.plans.mart import compute_mart_table

MIN_HISTORY_MONTHS = 12
# Monthly damping factor, so that a stale trend isn't extrapolated indefinitely.
DAMPING = 0.99
# Cap on the absolute trend, in log rent per month. Steeper trends indicate bad readings.
MAX_TREND = 0.1


def forecast_rent(
    longrent: DataFrame,
    start: datetime.date = datetime.date(2020, 7, 1),
    horizon: int = 12,
) -> DataFrame:
    """Forecast ``horizon`` months from the month of ``start``, training only on earlier months.

    Each city's last observed rent is extrapolated at its long-run growth rate, slightly damped.
    ``actual_rent`` holds the observed rent for the forecast month, if available.
    """
    first_month = lit(start.replace(day=1))
    rents = compute_monthly_means(
        filter_positive_readings(longrent, "rental"), "rental"
    )
    trend = greatest(least(slope("y", "t"), lit(MAX_TREND)), lit(-MAX_TREND))
    models = (
        rents.filter(col("month_start") < first_month)
        .withColumns({"t": month_index("month_start"), "y": log("rental")})
        .groupBy("city")
        .agg(
            count("*").alias("months"),
            F.max("t").alias("last_t"),
            max_by("rental", "t").alias("last_rent"),
            trend.alias("trend"),
        )
        .filter(col("months") >= MIN_HISTORY_MONTHS)
    )
    months_ahead = month_index("month_start") - col("last_t")
    damped_months = (1 - F.pow(DAMPING, months_ahead)) / (1 - DAMPING)
    forecast = col("last_rent") * exp(col("trend") * damped_months)
    forecast_months = array(*[add_months(first_month, step) for step in range(horizon)])
    return (
        models.withColumn("month_start", explode(forecast_months))
        .join(
            rents.withColumnRenamed("rental", "actual_rent"),
            ["city", "month_start"],
            "left",
        )
        .select("city", "month_start", "actual_rent", forecast.alias("forecast_rent"))
    )


def run_rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's rent for the 12 months from July 2020, alongside the actual values."""
    return forecast_rent(compute_mart_table(spark, data_dir, "longrent"))
