"""Run named queries against a warehouse loaded from CSV files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rentmart.concurrency import run_concurrently
from rentmart.operators.reshape import union_all
from rentmart.plans.refresh import refresh_warehouse
from rentmart.plans.reports import (
    REPORTS,
    long_stay_price,
    months_above_average,
    short_stay_price,
)
from rentmart.registry import discover_queries
from rentmart.sources.landing import land_deliveries
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import MART, REPORT, Warehouse

# Queries that read directly from the mart, as (query function, input table).
MART_QUERIES = {
    "short_stay_price": (short_stay_price, "apartment"),
    "long_stay_price": (long_stay_price, "apartment"),
    "months_above_average": (months_above_average, "inventory"),
}
# The standard queries and the key columns of their results.
STANDARD_QUERIES = {
    "room_type_counts": ["neighbourhood", "room_type"],
    "hotel_reviews": ["neighbourhood"],
    "vacant_nights": ["neighbourhood"],
    "medium_stay_monthly_price": ["month"],
    "neighbourhood_price_range": ["neighbourhood"],
    "yearly_value_vs_inventory": ["year"],
    "yearly_rent_vs_inventory": ["year"],
    "monthly_value_vs_rent": ["month"],
    "yearly_value_vs_short_stay": ["year"],
    "summer_rent_vs_nightly": ["month"],
    "short_stay_price": ["city", "room_type"],
    "long_stay_price": ["city", "room_type"],
    "months_above_average": ["month"],
    "calendar_occupancy": ["city", "month_start"],
    "report_city_room_price": ["city", "room_type"],
    "report_rent_increase": ["city1", "year1"],
    "report_value_to_price": ["city", "type_room"],
    "report_rent_vs_occupancy": ["city"],
    "report_inventory_vs_availability": ["city"],
}


def execute_query(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a named batch query against an open warehouse's typed tables, read-only.

    Reports read from their views and mart queries from the mart. Other queries read the staging
    tables, using the file's delivery time as each row's capture time.
    """
    if (view := name.removeprefix("report_")) in REPORTS:
        return warehouse.read(REPORT, view)
    if name in MART_QUERIES:
        query, table = MART_QUERIES[name]
        return query(warehouse.read(MART, table))
    return discover_queries()[name](warehouse.spark, warehouse)


def combine_query_results(
    warehouse: Warehouse, names: Iterable[str] = STANDARD_QUERIES
) -> DataFrame:
    """Union query results in long format: query_name, key1, key2, measure and value."""

    def execute_and_unpivot(name: str) -> DataFrame:
        result = execute_query(warehouse, name)
        keys = STANDARD_QUERIES[name]
        key1, key2 = [*map(col, keys), lit(None)][:2]
        measures = [column for column in result.columns if column not in keys]
        return result.select(
            lit(name).alias("query_name"),
            key1.cast("string").alias("key1"),
            key2.cast("string").alias("key2"),
            *[col(measure).cast("double") for measure in measures],
        ).unpivot(["query_name", "key1", "key2"], measures, "measure", "value")

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(execute_and_unpivot, name) for name in names]
        )
    )


def run_query_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the delivered files and run the standard queries against it."""
    warehouse = Warehouse.scratch(spark)
    deliveries = read_table(spark, data_dir, "csv_deliveries")
    refresh_warehouse(
        warehouse, land_deliveries(deliveries, warehouse.folder("landing"))
    )
    return combine_query_results(warehouse)
