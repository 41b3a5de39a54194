"""Streaming job that aggregates weekly review activity. Reviews can arrive years late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, isnotnull, weekday, when
from pyspark.sql.streaming import StreamingQuery

from rentmart.schemas import BIGINT, DATE, STRING, build_schema
from rentmart.sources.tables import stream_table
from rentmart.sources.versioned import KeyedTable
from rentmart.sources.workspace import new_workspace
from rentmart.streaming.runner import get_batch_timestamp, start_stream

WEEK_KEY = ("market", "week_start")
COUNT_FIELDS = {"review_rows": BIGINT, "review_days": BIGINT, "listings": BIGINT}
WEEKLY_ACTIVITY_SCHEMA = build_schema(market=STRING, week_start=DATE, **COUNT_FIELDS)


class ReviewActivityStream:
    """Computes exact counts of reviews, reviewed listing days and listings per market and week.

    For each listing and week, the state store tracks the micro-batch in which each day was first
    seen, so a batch can derive its increments to the distinct counts. The increments are stored
    and summed on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.weeks = KeyedTable(
            spark,
            f"{path}/weeks",
            WEEKLY_ACTIVITY_SCHEMA,
            WEEK_KEY,
            resolve=_sum_weekly_counts,
        )

    def start(
        self, reviews: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Emit each review twice: keyed by listing for distinct counts, and by batch for row counts.
        stack_expr = "stack(2, listing_id, NULL, NULL, stamp) AS (listing_id, batch)"
        first_seen = [
            F.min(when(weekday("date") == day, col("stamp"))) for day in range(7)
        ]
        aggregates = (
            reviews.filter(isnotnull("listing_id") & isnotnull("date"))
            .withColumn("week_start", date_sub("date", weekday("date")))
            .withColumn("stamp", get_batch_timestamp())
            .selectExpr(*WEEK_KEY, "date", "stamp", stack_expr)
            .groupBy(*WEEK_KEY, "listing_id", "batch")
            .agg(
                count("*").alias("reviews"),
                array(*first_seen).alias("first_seen"),
                F.max("stamp").alias("stamp"),
            )
        )
        return start_stream(aggregates, self.path, self.apply, trigger_interval)

    def apply(self, aggregates: DataFrame, batch_id: int) -> None:
        increments = aggregates.selectExpr(
            *WEEK_KEY,
            "if(batch IS NULL, 0, reviews) AS review_rows",
            "size(filter(first_seen, seen -> batch IS NULL AND seen = stamp)) AS review_days",
            "int(batch IS NULL AND array_min(first_seen) = stamp) AS listings",
        )
        self.weeks.upsert(increments, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()


def run_stream_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly review activity per market, counting late reviews in their event-time week."""
    job = ReviewActivityStream(spark, new_workspace(spark))
    job.start(stream_table(spark, data_dir, "listing_reviews")).awaitTermination()
    return job.result()


def _sum_weekly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*WEEK_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNT_FIELDS]
    )
