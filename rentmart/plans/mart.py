"""The data mart: nine tables modelled from the staged rentals and market series.

Rows are deduplicated within a market, never across markets. A host who reports the same count
in two markets has listings in both, and cleansing sums the two counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit

from rentmart.concurrency import run_concurrently
from rentmart.operators.days import deduplicate_days
from rentmart.operators.keys import count_rows
from rentmart.operators.reshape import union_labelled, unpivot_markets
from rentmart.schemas import MARKETS, MART_APARTMENT_SCHEMA
from rentmart.sources.tables import read_drifted_table, read_table
from rentmart.sources.warehouse import MART, Warehouse

# Reads a staged input table by name.
StagingReader = Callable[[str], DataFrame]


def build_mart_host(listings: DataFrame) -> DataFrame:
    """Build the host table: distinct names and listing counts per host. Nulls are kept."""
    listings_count = col("calculated_host_listings_count").alias("listings_count")
    return (
        listings.select("market", "host_id", "host_name", listings_count)
        .distinct()
        .drop("market")
    )


def build_mart_location(listings: DataFrame) -> DataFrame:
    """Build the location table: distinct neighbourhoods and coordinates per listing."""
    locations = listings.filter(isnotnull("id")).select(
        "market",
        col("id").alias("listing_id"),
        "neighbourhood_group",
        col("neighbourhood").cast("string"),
        "latitude",
        "longitude",
    )
    return locations.distinct().drop("market")


def get_listing_versions(listings: DataFrame) -> DataFrame:
    """Return the apartment columns sourced from listings, one row per market and version."""
    listing_columns = [
        column for column in MART_APARTMENT_SCHEMA.names if column != "maximum_nights"
    ]
    return (
        listings.filter(isnotnull("id"))
        .withColumns({"listing_id": col("id"), "city": coalesce("city", "market")})
        .select("market", *listing_columns)
        .distinct()
    )


def get_stay_limits(calendar: DataFrame) -> DataFrame:
    """Return the calendar's distinct ``maximum_nights`` values per market and listing."""
    valid_rows = calendar.filter(isnotnull("listing_id"))
    return valid_rows.select("market", "listing_id", "maximum_nights").distinct()


def join_versions_with_stay_limits(
    versions: DataFrame, stay_limits: DataFrame
) -> DataFrame:
    """Join listing versions to stay limits. Both are distinct, so no deduplication is needed."""
    return versions.join(stay_limits, ["market", "listing_id"]).select(
        *MART_APARTMENT_SCHEMA.names
    )


def build_mart_apartment(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the apartment table: one row per listing version and maximum stay in its calendar.

    The calendar is reduced to a few rows per listing before the join. The inner join drops
    listings that are missing from their market's calendar.
    """
    return join_versions_with_stay_limits(
        get_listing_versions(listings), get_stay_limits(calendar)
    )


def select_night_states(calendar: DataFrame) -> DataFrame:
    """Select (market, listing_id, date, available) from rows with a non-null listing ID."""
    valid_rows = calendar.filter(isnotnull("listing_id"))
    return valid_rows.select("market", "listing_id", "date", "available")


def get_distinct_night_states(calendar: DataFrame) -> DataFrame:
    """Return the distinct rows of ``select_night_states``."""
    return deduplicate_days(select_night_states(calendar))


def mart_calendar(calendar: DataFrame) -> DataFrame:
    """Build the calendar table. A night scraped as both available and blocked keeps both rows."""
    return get_distinct_night_states(calendar).drop("market")


def build_mart_review(reviews: DataFrame) -> DataFrame:
    """Build the review table: distinct review dates per listing. Nulls are kept."""
    return reviews.select("market", "listing_id", "date").distinct().drop("market")


def build_mart_series(
    wide: DataFrame, value: str, markets: Sequence[str] = MARKETS
) -> DataFrame:
    """Unpivot a wide series to (date, value, city), deduplicating within each market."""
    return unpivot_markets(wide, markets, value).distinct().drop("market")


def mart_cities(spark: SparkSession, markets: Sequence[str] = MARKETS) -> DataFrame:
    """Build the city dimension from ``markets``, independently of the input data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(markets))).alias("city")
    )


class MartTable(NamedTuple):
    """A mart table's build function and input table names."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def rows(self, staged: StagingReader) -> DataFrame:
        return self.build(*map(staged, self.inputs))


MART_TABLES = {
    "host": MartTable(build_mart_host, ("listings",)),
    "location": MartTable(build_mart_location, ("listings",)),
    "apartment": MartTable(build_mart_apartment, ("listings", "listing_calendar")),
    "calendar": MartTable(mart_calendar, ("listing_calendar",)),
    "review": MartTable(build_mart_review, ("listing_reviews",)),
    "longrent": MartTable(partial(build_mart_series, value="rental"), ("rent_series",)),
    "home_value": MartTable(
        partial(build_mart_series, value="home_value"), ("home_value_series",)
    ),
    "inventory": MartTable(
        partial(build_mart_series, value="inventory"), ("inventory_series",)
    ),
}


def build_mart_table(
    warehouse: Warehouse, staged: StagingReader, name: str
) -> DataFrame:
    """Overwrite one of the ``MART_TABLES`` and return the saved table."""
    return warehouse.save(MART, name, MART_TABLES[name].rows(staged))


def add_cities(warehouse: Warehouse, cities: Sequence[str]) -> None:
    """Append cities to the dimension by column name."""
    rows = mart_cities(warehouse.spark, cities)
    table = warehouse.table(MART, "cities")
    warehouse.spark.sql(
        f"INSERT INTO {table} BY NAME SELECT * FROM {{rows}}", rows=rows
    )


def build_cities(warehouse: Warehouse, markets: Sequence[str] = MARKETS) -> DataFrame:
    """Recreate the city dimension and populate it from ``markets``."""
    warehouse.save(MART, "cities", mart_cities(warehouse.spark).limit(0))
    add_cities(warehouse, markets)
    return warehouse.read(MART, "cities")


def build_mart(warehouse: Warehouse, staged: StagingReader) -> DataFrame:
    """Rebuild all nine tables concurrently and return their row counts."""
    builders = {
        name: partial(build_mart_table, warehouse, staged, name) for name in MART_TABLES
    }
    builders["cities"] = partial(build_cities, warehouse)
    tables = run_concurrently(warehouse.spark, builders.values())
    return union_labelled(
        dict(zip(builders, map(count_rows, tables), strict=True)), "table_name"
    )


def compute_mart_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute a mart table from the input tables in ``data_dir`` without saving it."""
    return MART_TABLES[name].rows(partial(read_table, spark, data_dir))


def store_mart_table(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Build and save a mart table from the inputs in ``data_dir``, and return the saved table."""
    return warehouse.save(
        MART, name, compute_mart_table(warehouse.spark, data_dir, name)
    )


def run_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the nine mart tables and return their row counts."""
    return build_mart(
        Warehouse.scratch(spark), partial(read_drifted_table, spark, data_dir)
    )


def run_mart_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the host table."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "host")


def run_mart_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the location table, tolerating numeric neighbourhoods from schema drift."""
    read_staging = partial(read_drifted_table, spark, data_dir)
    return build_mart_table(Warehouse.scratch(spark), read_staging, "location")


def run_mart_apartment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the apartment table of listings joined to their maximum stays."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "apartment")


def run_mart_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the calendar table of nightly availability per listing."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "calendar")


def run_mart_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table of review dates."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "review")


def run_mart_longrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table of long-term rents by date and city."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "longrent")


def run_mart_home_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table of home values by date and city."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "home_value")


def run_mart_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the table of for-sale inventory by date and city."""
    return store_mart_table(Warehouse.scratch(spark), data_dir, "inventory")
