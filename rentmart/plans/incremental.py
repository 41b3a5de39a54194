"""Stored tables that are updated incrementally, without a full rebuild.

Each class manages a directory and ingests batches through ``apply``. Applying a batch is
idempotent, and an interrupted run leaves the previous version readable, so recovery is just a
rerun. Cost scales with batch size because the stored table is not read.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from rentmart.concurrency import run_concurrently
from rentmart.operators.days import get_latest_per_day
from rentmart.operators.reshape import unpivot_markets
from rentmart.operators.runs import build_validity_periods
from rentmart.plans.cleansing import APARTMENT_KEY, merge_apartments
from rentmart.plans.current import NIGHT_KEY, get_latest_listings
from rentmart.plans.mart import (
    get_listing_versions,
    get_distinct_night_states,
    get_stay_limits,
)
from rentmart.plans.staging import stage_deliveries
from rentmart.schemas import (
    BIGINT,
    BOOLEAN,
    CLEANSED_APARTMENT_SCHEMA,
    DATE,
    DOUBLE,
    LISTINGS_SCHEMA,
    MARKETS,
    MART_APARTMENT_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from rentmart.sources.tables import ALL_FILES_OPTIONS, read_table, read_tables
from rentmart.sources.versioned import KeyedTable, VersionedTable, partition_by_value
from rentmart.sources.warehouse import MART, Warehouse
from rentmart.sources.workspace import new_workspace
from rentmart.streaming.runner import start_stream

NIGHT_STATES_SCHEMA = build_schema(
    market=STRING, listing_id=BIGINT, date=DATE, available=BOOLEAN
)
NIGHTLY_CALENDAR_SCHEMA = build_schema(
    listing_id=BIGINT,
    date=DATE,
    available=BOOLEAN,
    price=DOUBLE,
    minimum_nights=BIGINT,
    maximum_nights=BIGINT,
    as_of=TIMESTAMP,
)
LISTING_VERSION_SCHEMA = StructType(
    [
        field
        for field in MART_APARTMENT_SCHEMA
        if field.name not in ("listing_id", "maximum_nights")
    ]
).add("market", STRING)
STAY_LIMIT_SCHEMA = build_schema(maximum_nights=BIGINT, market=STRING)
APARTMENT_UPDATES_SCHEMA = build_schema(
    listing_id=BIGINT, version=LISTING_VERSION_SCHEMA, stay_limit=STAY_LIMIT_SCHEMA
)
RENT_HISTORY_SCHEMA = build_schema(
    city=STRING,
    date=DATE,
    old_rental=DOUBLE,
    delivered_at=TIMESTAMP,
    delivered_rental=DOUBLE,
)


class CurrentListings:
    """The latest snapshot of each listing. Late-arriving data never overwrites newer data."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, LISTINGS_SCHEMA, ["id"], resolve=get_latest_listings
        )

    def apply(self, snapshots: DataFrame) -> None:
        self.table.upsert(snapshots)


class NightlyCalendar:
    """The latest record per listing and date. Late-arriving data never overwrites newer data."""

    def __init__(self, spark: SparkSession, path: str):
        get_latest = partial(get_latest_per_day, keys=["listing_id"], as_of="as_of")
        self.table = KeyedTable(
            spark, path, NIGHTLY_CALENDAR_SCHEMA, NIGHT_KEY, resolve=get_latest
        )

    def apply(self, calendar: DataFrame, as_of: str) -> None:
        """Upsert calendar rows, using the column named by ``as_of`` as the effective timestamp."""
        updates = (
            calendar.filter(isnotnull("listing_id") & isnotnull("date"))
            .withColumn("as_of", F.col(as_of))
            .select(*NIGHTLY_CALENDAR_SCHEMA.names)
        )
        self.table.upsert(updates)


class MarketCalendars:
    """The mart calendar, partitioned by market so each market can be overwritten independently."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, NIGHT_STATES_SCHEMA, partition_by_value("market")
        )

    def apply(self, calendar: DataFrame) -> None:
        """Overwrite the partition of each market that has valid rows in ``calendar``."""
        self.table.replace(get_distinct_night_states(calendar))


class RentHistory:
    """The originally published rent and its latest revision for each city and date."""

    KEY = ("city", "date")

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, RENT_HISTORY_SCHEMA, self.KEY, resolve=self._resolve
        )

    def load(self, rent_series: DataFrame) -> None:
        """Load the original wide-format series, keeping the maximum rent per city and date."""
        initial_columns = {
            "old_rental": F.col("rental"),
            "delivered_at": lit(None).cast(TIMESTAMP),
            "delivered_rental": lit(None).cast(DOUBLE),
        }
        self._merge(
            unpivot_markets(rent_series, MARKETS, "rental").withColumns(initial_columns)
        )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert wide-format rows with a ``delivered_at`` column. Nulls never overwrite values."""
        rents = unpivot_markets(revisions, MARKETS, "rental", carry=["delivered_at"])
        revision_columns = {
            "old_rental": lit(None).cast(DOUBLE),
            "delivered_rental": F.col("rental"),
        }
        self._merge(rents.withColumns(revision_columns))

    def changes(self) -> DataFrame:
        """Return the original rent, current rent and change type for each city and date."""
        old_rental = F.col("old_rental")
        delivered_rental = F.col("delivered_rental")
        change_type = (
            when(delivered_rental.isNull(), "untouched")
            .when(old_rental.isNull(), "inserted")
            .when(old_rental == delivered_rental, "confirmed")
            .otherwise("revised")
        )
        rental = coalesce(delivered_rental, old_rental).alias("rental")
        return self.table.read().select(
            *self.KEY, old_rental, rental, change_type.alias("change_type")
        )

    def _merge(self, rents: DataFrame) -> None:
        self.table.upsert(rents.filter(isnotnull("date") & isnotnull("rental")))

    def _resolve(self, rents: DataFrame) -> DataFrame:
        latest_revision = F.max(struct("delivered_at", "delivered_rental")).alias(
            "latest"
        )
        resolved = rents.groupBy(*self.KEY).agg(
            F.max("old_rental").alias("old_rental"), latest_revision
        )
        return resolved.select(*self.KEY, "old_rental", "latest.*")


class CleansedApartments:
    """The cleansed apartment table, updated from listing and calendar batches in any order.

    Spark's state store holds each listing's distinct versions and stay limits, which are far
    smaller than the raw history. Each batch is appended to an input directory, and a streaming
    query over that directory recomputes and upserts only the affected listings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(
            spark, f"{path}/merged", CLEANSED_APARTMENT_SCHEMA, APARTMENT_KEY
        )

    def apply(self, listings: DataFrame, calendar: DataFrame) -> None:
        """Ingest a batch of listings and calendar rows; either may be empty."""
        version = struct(*LISTING_VERSION_SCHEMA.names).alias("version")
        stay_limit = struct(*STAY_LIMIT_SCHEMA.names).alias("stay_limit")
        versions = get_listing_versions(listings).select("listing_id", version)
        stay_limits = get_stay_limits(calendar).select("listing_id", stay_limit)
        input_dir = f"{self.path}/inbox"
        versions.unionByName(stay_limits, allowMissingColumns=True).write.parquet(
            input_dir, mode="append"
        )

        reader = self.table.spark.readStream.schema(APARTMENT_UPDATES_SCHEMA).options(
            **ALL_FILES_OPTIONS
        )
        agg_exprs = [collect_set(col).alias(col) for col in ("version", "stay_limit")]
        listing_state = reader.parquet(input_dir).groupBy("listing_id").agg(*agg_exprs)
        start_stream(listing_state, self.path, self._merge).awaitTermination()

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        apartments = (
            updates.withColumn("version", explode("version"))
            .withColumn("stay_limit", explode("stay_limit"))
            .filter(F.col("version.market") == F.col("stay_limit.market"))
            .select("listing_id", "version.*", "stay_limit.maximum_nights")
        )
        self.table.upsert(merge_apartments(apartments))


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's price and minimum stay."""
    terms = (
        listings.filter(isnotnull("id"))
        .groupBy(F.col("id").alias("listing_id"), "scraped_at")
        .agg(F.max(struct("price", "minimum_nights")).alias("terms"))
    )
    periods = build_validity_periods(terms, "listing_id", "scraped_at", "terms")
    return periods.select("listing_id", "version", "terms.*", "valid_from", "valid_to")


def build_backfill_filters(snapshots: DataFrame, num_batches: int = 2) -> list[Column]:
    """Build filters that split the ``scraped_at`` range evenly, with open-ended outer intervals."""
    epoch_seconds = unix_seconds("scraped_at")
    scraped_at = F.col("scraped_at")
    start, end = (
        snapshots.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    )
    bounds = [start + (end - start) * i // num_batches for i in range(1, num_batches)]
    start_filters = [
        lit(True),
        *(scraped_at >= timestamp_seconds(lit(bound)) for bound in bounds),
        lit(False),
    ]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise(start_filters)
    ]


def run_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current listings table in chronological batches."""
    current_listings = CurrentListings(spark, new_workspace(spark))
    listings = read_table(spark, data_dir, "listings")
    for batch_filter in build_backfill_filters(listings):
        current_listings.apply(listings.filter(batch_filter))
    return current_listings.table.read()


def run_upsert_calendar_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly calendar, then upsert the rows from the delivered files."""
    warehouse = Warehouse.scratch(spark)
    calendar, deliveries = read_tables(
        spark, data_dir, "listing_calendar", "csv_deliveries"
    )
    nightly_calendar = NightlyCalendar(spark, warehouse.folder("nightly_calendar"))
    load_base = partial(nightly_calendar.apply, calendar, as_of="scraped_at")
    stage_updates = partial(stage_deliveries, warehouse, deliveries, "calendar")
    _, (updates,) = run_concurrently(spark, [load_base, stage_updates])
    nightly_calendar.apply(updates, as_of="delivered_at")
    return nightly_calendar.table.read()


def run_upsert_rent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rent history, upsert the delivered revisions and report the changes."""
    warehouse = Warehouse.scratch(spark)
    rents, deliveries = read_tables(spark, data_dir, "rent_series", "csv_deliveries")
    history = RentHistory(spark, warehouse.folder("rent_history"))
    stage_revisions = partial(stage_deliveries, warehouse, deliveries, "rental")
    _, (revisions,) = run_concurrently(
        spark, [partial(history.load, rents), stage_revisions]
    )
    history.apply(revisions)
    return history.changes()


def run_refresh_market_calendar(
    spark: SparkSession, data_dir: str, market: str = "Boston"
) -> DataFrame:
    """Load the mart calendar, then overwrite one market's partition with its delivered files."""
    warehouse = Warehouse.scratch(spark)
    calendar, deliveries = read_tables(
        spark, data_dir, "listing_calendar", "csv_deliveries"
    )
    calendars = MarketCalendars(spark, warehouse.folder("market_calendars"))
    market_deliveries = deliveries.filter(F.col("market") == market)
    stage_updates = partial(stage_deliveries, warehouse, market_deliveries, "calendar")
    _, (updates,) = run_concurrently(
        spark, [partial(calendars.apply, calendar), stage_updates]
    )
    calendars.apply(updates)
    return calendars.table.read()


def run_incremental_apartment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cleansed apartment table in chronological batches."""
    apartments = CleansedApartments(spark, new_workspace(spark))
    listings, calendar = read_tables(spark, data_dir, "listings", "listing_calendar")
    for batch_filter in build_backfill_filters(listings):
        apartments.apply(listings.filter(batch_filter), calendar.filter(batch_filter))
    return apartments.table.read()


def run_listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history of each listing's price and minimum stay to the mart."""
    history = listing_price_history(read_table(spark, data_dir, "listings"))
    return Warehouse.scratch(spark).save(MART, "listing_price_history", history)
