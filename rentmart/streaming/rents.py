"""Streaming job that updates the year-over-year rent report from wide-format rent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, isnotnull, trunc
from pyspark.sql.streaming import StreamingQuery

from rentmart.operators.duplicates import deduplicate_within_batches
from rentmart.plans.mart import build_mart_series
from rentmart.plans.reports import report
from rentmart.schemas import BIGINT, DATE, DOUBLE, STRING, build_schema
from rentmart.sources.tables import stream_table
from rentmart.sources.versioned import DEFAULT_BUCKETS, KeyedTable, partition_by_hash
from rentmart.sources.workspace import new_workspace
from rentmart.streaming.runner import start_stream

YEAR_KEY = ("city", "date")
PAIR_KEY = ("city1", "year1")
YEARLY_RENTS_SCHEMA = build_schema(city=STRING, date=DATE, rental=DOUBLE)
RENT_INCREASES_SCHEMA = build_schema(
    percent_rent_increase=DOUBLE,
    rent1=DOUBLE,
    rent2=DOUBLE,
    year1=BIGINT,
    year2=BIGINT,
    city1=STRING,
)


class RentIncreaseStream:
    """Averages deduplicated rents per city and year, then computes year-over-year changes.

    All year pairs of an updated city are recomputed from the stored averages, so a late record
    refreshes the comparisons with both the previous and the next year.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        self.path = path
        by_city = partition_by_hash("city", num_buckets)
        self.years = KeyedTable(
            spark, f"{path}/years", YEARLY_RENTS_SCHEMA, YEAR_KEY, by=by_city
        )
        self.pairs = KeyedTable(spark, f"{path}/pairs", RENT_INCREASES_SCHEMA, PAIR_KEY)

    def start(
        self, rent_series: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        yearly_rents = (
            build_mart_series(
                deduplicate_within_batches(rent_series.filter(isnotnull("date"))),
                "rental",
            )
            .groupBy("city", trunc("date", "year").alias("date"))
            .agg(avg("rental").alias("rental"))
        )
        return start_stream(yearly_rents, self.path, self.apply, trigger_interval)

    def apply(self, changed_years: DataFrame, batch_id: int) -> None:
        rent_history = self.years.read_matching(
            self.years.upsert(changed_years), ["city"]
        )
        self.pairs.upsert(report("rent_increase", longrent=rent_history))

    def result(self) -> DataFrame:
        return self.pairs.read()


def run_stream_rent_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year rent changes from the stream, handling late and duplicate records."""
    job = RentIncreaseStream(spark, new_workspace(spark))
    job.start(stream_table(spark, data_dir, "rent_series")).awaitTermination()
    return job.result()
