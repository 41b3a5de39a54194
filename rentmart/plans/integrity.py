"""Primary and foreign key checks for the warehouse. Violations are reported and don't fail jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmart.concurrency import run_concurrently
from rentmart.operators.days import count_distinct_days
from rentmart.operators.keys import profile_foreign_key, profile_primary_key
from rentmart.operators.reshape import union_labelled
from rentmart.plans.cleansing import CLEANSING_JOBS, cleanse, merge_apartments
from rentmart.plans.mart import (
    select_night_states,
    compute_mart_table,
    store_mart_table,
)
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import CLEANSED, MART, Warehouse


def check_primary_keys(warehouse: Warehouse) -> DataFrame:
    """Profile the stored apartment and host tables' primary keys, before and after cleansing."""
    profiles = {
        f"{prefix}{name}": profile_primary_key(warehouse.read(layer, name), job.key)
        for name, job in CLEANSING_JOBS.items()
        for layer, prefix in ((MART, ""), (CLEANSED, "cleansed_"))
    }
    return union_labelled(profiles, "table_name")


def check_foreign_keys(
    cleansed_apartment: DataFrame,
    host: DataFrame,
    location: DataFrame,
    calendar: DataFrame,
    review: DataFrame,
    nights_per_row: str = "1",
) -> DataFrame:
    """Count orphan rows for each foreign key in the mart, labelled ``<child>_<parent>``.

    If the calendar is pre-aggregated, ``nights_per_row`` names its night count column.
    """
    profiles = {
        "apartment_host": profile_foreign_key(cleansed_apartment, host, "host_id"),
        "host_apartment": profile_foreign_key(host, cleansed_apartment, "host_id"),
        "calendar_location": profile_foreign_key(
            calendar, location, "listing_id", nights_per_row
        ),
        "review_location": profile_foreign_key(review, location, "listing_id"),
    }
    return union_labelled(profiles, "relation")


def check_cleansed_tables(warehouse: Warehouse) -> DataFrame:
    """Check the cleansed tables' keys and return (check_name, checked_rows, violations, passed)."""
    apartment = warehouse.read(CLEANSED, "apartment")
    host = warehouse.read(CLEANSED, "host")
    violation_count = col("row_count") - col("distinct_keys")
    checks = {
        f"{name}_primary_key": profile_primary_key(df, CLEANSING_JOBS[name].key).select(
            col("row_count").alias("checked_rows"), violation_count.alias("violations")
        )
        for name, df in (("apartment", apartment), ("host", host))
    }
    checks["apartment_host_foreign_key"] = profile_foreign_key(
        apartment, host, "host_id"
    ).select(
        col("child_rows").alias("checked_rows"), col("orphan_rows").alias("violations")
    )
    return union_labelled(checks, "check_name").withColumn(
        "passed", col("violations") == 0
    )


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both cleansing jobs and compare row counts with distinct key counts before and after."""
    warehouse = Warehouse.scratch(spark)

    def build_and_cleanse(name: str) -> None:
        store_mart_table(warehouse, data_dir, name)
        cleanse(warehouse, name)

    run_concurrently(
        spark, [partial(build_and_cleanse, name) for name in CLEANSING_JOBS]
    )
    return check_primary_keys(warehouse)


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows, alongside the count that a NOT IN check would report."""
    compute_table = partial(compute_mart_table, spark, data_dir)
    cleansed = merge_apartments(compute_table("apartment"))
    calendar = read_table(spark, data_dir, "listing_calendar")
    night_counts = count_distinct_days(select_night_states(calendar))
    return check_foreign_keys(
        cleansed,
        compute_table("host"),
        compute_table("location"),
        night_counts,
        compute_table("review"),
        nights_per_row="days",
    )
