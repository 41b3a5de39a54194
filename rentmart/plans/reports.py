"""The five report views, and ad hoc queries on the mart.

Persistent views require SQL text, so each report is a Spark SQL template with a placeholder per
input. ``publish_report`` substitutes table names; ``report`` substitutes DataFrames.
"""

from __future__ import annotations

from functools import partial
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from rentmart.concurrency import run_concurrently
from rentmart.functions.dates import in_year, month_of
from rentmart.plans.cleansing import merge_apartments
from rentmart.plans.mart import MART_TABLES, compute_mart_table, store_mart_table
from rentmart.sources.warehouse import CLEANSED, MART, Warehouse


def _build_consecutive_years_sql(source_table: str, value: str) -> str:
    """Build SQL for the year-over-year change in each city's mean, for consecutive years only."""
    return f"""
        SELECT city, year1, year2, mean1, mean2,
               try_divide(100 * (mean2 - mean1), mean1) AS percent_change
        FROM (
            SELECT city, year2, mean2,
                   lag(year2) OVER (PARTITION BY city ORDER BY year2) AS year1,
                   lag(mean2) OVER (PARTITION BY city ORDER BY year2) AS mean1
            FROM (
                SELECT city, bigint(year(date)) AS year2, avg({value}) AS mean2
                FROM {source_table}
                WHERE date IS NOT NULL AND city IS NOT NULL
                GROUP BY city, bigint(year(date))
            )
        )
        WHERE year1 + 1 = year2
    """


REPORTS = {
    # Reads the uncleansed table, so each listing is weighted by its row count.
    "city_room_price": """
        SELECT avg(price) AS avg_price, city, room_type
        FROM {apartment}
        GROUP BY city, room_type
        ORDER BY city, room_type
    """,
    "rent_increase": f"""
        SELECT percent_change AS percent_rent_increase, mean1 AS rent1, mean2 AS rent2,
               year1, year2, city AS city1
        FROM ({_build_consecutive_years_sql("{longrent}", "rental")})
    """,
    "value_to_price": """
        WITH homes AS (
            SELECT city, avg(home_value) AS home_value
            FROM {home_value}
            WHERE date >= DATE '2016-01-01'
            GROUP BY city
        ), rooms AS (
            SELECT city, room_type, avg(price) AS price
            FROM {cleansed_apartment}
            GROUP BY city, room_type
        )
        SELECT home_value, city, price AS avg_apt_price_day, room_type AS type_room,
               try_divide(home_value, price) AS homeval_to_apt_ratio
        FROM homes JOIN rooms USING (city)
        ORDER BY city
    """,
    # An apartment counts as occupied when it has no available nights in the coming year.
    "rent_vs_occupancy": f"""
        WITH growth AS (
            SELECT city, avg(percent_change) AS avg_percent_rent_inc
            FROM ({_build_consecutive_years_sql("{longrent}", "rental")})
            WHERE year1 > 2017
            GROUP BY city
        ), supply AS (
            SELECT city, count(*) AS apartments, count_if(availability > 0) AS vacant
            FROM {{cleansed_apartment}}
            GROUP BY city
        )
        SELECT avg_percent_rent_inc, city, 100 * (apartments - vacant) / apartments AS occupy_rate
        FROM growth JOIN supply USING (city)
        WHERE vacant > 0
    """,
    "inventory_vs_availability": f"""
        WITH for_sale AS (
            SELECT city, avg(percent_change) AS avg_change_inventory
            FROM ({_build_consecutive_years_sql("{inventory}", "inventory")})
            GROUP BY city
        ), supply AS (
            SELECT city, avg(availability) AS avg_availability
            FROM {{cleansed_apartment}}
            GROUP BY city
        )
        SELECT avg_availability, avg_change_inventory, city
        FROM for_sale JOIN supply USING (city)
    """,
}


def get_report_inputs(name: str) -> set[str]:
    """Return a report's input table names: mart tables or ``cleansed_apartment``."""
    return {field for _, field, _, _ in Formatter().parse(REPORTS[name]) if field}


def report(name: str, **inputs: DataFrame) -> DataFrame:
    """Compute a report from DataFrames keyed by the names from ``get_report_inputs``."""
    return next(iter(inputs.values())).sparkSession.sql(REPORTS[name], **inputs)


def publish_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Publish a report as a view over the warehouse's stored tables, and return its rows."""
    tables = {table: warehouse.table(MART, table) for table in MART_TABLES}
    tables["cleansed_apartment"] = warehouse.table(CLEANSED, "apartment")
    return warehouse.publish(name, REPORTS[name].format(**tables))


def short_stay_price(apartment: DataFrame, below_nights: int = 10) -> DataFrame:
    """Return the mean nightly price per city and room type for minimum stays under a limit."""
    short_stays = apartment.filter(col("minimum_nights") < below_nights)
    return report("city_room_price", apartment=short_stays)


def long_stay_price(apartment: DataFrame, above_nights: int = 90) -> DataFrame:
    """Return the mean nightly price per city and room type for minimum stays over a limit."""
    long_stays = apartment.filter(col("minimum_nights") > above_nights)
    return report("city_room_price", apartment=long_stays)


def months_above_average(
    inventory: DataFrame, city: str = "Boston", year: int = 2019
) -> DataFrame:
    """Return the months whose mean inventory exceeds the mean of all that year's observations."""
    observations = inventory.filter((col("city") == city) & in_year("date", year))
    return (
        observations.groupBy(month_of("date").alias("month"))
        .agg(avg("inventory").alias("inventory_in_month"))
        .filter(col("inventory_in_month") > observations.agg(avg("inventory")).scalar())
        .select("inventory_in_month", "month")
        .orderBy("inventory_in_month", "month")
    )


def run_report_city_room_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of mean nightly price per city and room type."""
    return _publish_in_temp_warehouse(spark, data_dir, "city_room_price")


def run_report_rent_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each city's year-over-year change in mean rent."""
    return _publish_in_temp_warehouse(spark, data_dir, "rent_increase")


def run_report_value_to_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of the ratio of home value to nightly price, per city and room type."""
    return _publish_in_temp_warehouse(spark, data_dir, "value_to_price")


def run_report_rent_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view comparing recent rent growth with the share of fully booked listings."""
    return _publish_in_temp_warehouse(spark, data_dir, "rent_vs_occupancy")


def run_report_inventory_vs_availability(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Publish the view comparing mean availability with the yearly change in homes for sale."""
    return _publish_in_temp_warehouse(spark, data_dir, "inventory_vs_availability")


def run_short_stay_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean nightly price per city and room type for minimum stays under 10 nights."""
    return short_stay_price(compute_mart_table(spark, data_dir, "apartment"))


def run_long_stay_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean nightly price per city and room type for minimum stays over 90 nights."""
    return long_stay_price(compute_mart_table(spark, data_dir, "apartment"))


def run_months_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months of 2019 in which Boston's for-sale inventory was above average."""
    return months_above_average(compute_mart_table(spark, data_dir, "inventory"))


def _publish_in_temp_warehouse(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)

    def materialise_input(table: str) -> DataFrame:
        if table in MART_TABLES:
            return store_mart_table(warehouse, data_dir, table)
        merged = merge_apartments(compute_mart_table(spark, data_dir, "apartment"))
        return warehouse.save(CLEANSED, "apartment", merged)

    run_concurrently(
        spark, [partial(materialise_input, table) for table in get_report_inputs(name)]
    )
    return publish_report(warehouse, name)
