"""Streaming jobs that update tables from calendar snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rentmart.operators.days import pack_daily_max, unpack_days
from rentmart.plans.current import current_listings, get_valid_nights
from rentmart.plans.incremental import NIGHT_STATES_SCHEMA
from rentmart.schemas import BIGINT, DATE, STRING, build_schema
from rentmart.sources.tables import read_table, stream_table
from rentmart.sources.versioned import KeyedTable, VersionedTable
from rentmart.sources.workspace import checkpoint, new_workspace
from rentmart.streaming.runner import get_batch_timestamp, start_stream

AREA_KEY = ("market", "neighbourhood")
BLOCK_KEY = ("listing_id", "first_day")
COUNT_FIELDS = {"nights": BIGINT, "vacant_nights": BIGINT}
BLOCK_COUNTS_SCHEMA = build_schema(
    listing_id=BIGINT,
    first_day=DATE,
    market=STRING,
    neighbourhood=STRING,
    **COUNT_FIELDS,
)


class MartCalendarStream:
    """Appends distinct night states to the mart calendar, dropping duplicates however late.

    The state store tracks the micro-batch in which each night state was first seen. Only those
    first seen in the current micro-batch are appended.
    """

    KEYS = ("market", "listing_id", "available", "is_dated")

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(spark, f"{path}/calendar", NIGHT_STATES_SCHEMA)

    def start(
        self, calendar: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        events = calendar.filter(isnotnull("listing_id")).withColumns(
            {
                "is_dated": isnotnull("date"),
                "date": coalesce("date", date_from_unix_date(lit(0))),
                "age": -get_batch_timestamp(),
            }
        )
        blocks = pack_daily_max(
            events, self.KEYS, "age", F.min("age").alias("youngest")
        )
        return start_stream(blocks, self.path, self.apply, trigger_interval)

    def apply(self, blocks: DataFrame, batch_id: int) -> None:
        new_nights = unpack_days(blocks, [*self.KEYS, "youngest"], "age").filter(
            "age = youngest"
        )
        output = new_nights.withColumn("date", when(col("is_dated"), col("date")))
        self.table.append(output, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class VacantNightsStream:
    """Counts known and vacant nights per neighbourhood, using each night's latest snapshot.

    The state store holds each night's latest state. Each micro-batch upserts counts for the blocks
    of nights that it updates, and the blocks are summed on read. The listings are static, so
    counting against different listings requires starting on a new path.
    """

    def __init__(self, spark: SparkSession, path: str, listings: DataFrame):
        self.path = path
        self.areas = checkpoint(
            current_listings(listings).select("listing_id", *AREA_KEY)
        )
        self.counts = KeyedTable(
            spark, f"{path}/counts", BLOCK_COUNTS_SCHEMA, BLOCK_KEY
        )

    def start(
        self, calendar: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        blocks = pack_daily_max(get_valid_nights(calendar), ["listing_id"], "state")
        return start_stream(blocks, self.path, self.apply, trigger_interval)

    def apply(self, blocks: DataFrame, batch_id: int) -> None:
        block_counts = blocks.selectExpr(
            *BLOCK_KEY,
            "size(array_compact(state)) AS nights",
            "size(filter(state, day -> day & 1 = 1)) AS vacant_nights",
        )
        # Use an outer join because state is only committed for blocks the batch fully consumes.
        self.counts.upsert(block_counts.join(self.areas, "listing_id", "left"))

    def result(self) -> DataFrame:
        matched = self.counts.read().filter(isnotnull("market"))
        return matched.groupBy(*AREA_KEY).agg(
            *[F.sum(name).alias(name) for name in COUNT_FIELDS]
        )


def run_stream_mart_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available calendar snapshots into the mart calendar and return it."""
    job = MartCalendarStream(spark, new_workspace(spark))
    job.start(stream_table(spark, data_dir, "listing_calendar")).awaitTermination()
    return job.result()


def run_stream_vacant_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available calendar snapshots and return vacant night counts per neighbourhood."""
    job = VacantNightsStream(
        spark, new_workspace(spark), read_table(spark, data_dir, "listings")
    )
    job.start(stream_table(spark, data_dir, "listing_calendar")).awaitTermination()
    return job.result()
