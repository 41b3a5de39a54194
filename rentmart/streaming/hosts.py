"""Streaming job that updates the cleansed host table from listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentmart.operators.duplicates import deduplicate_within_batches
from rentmart.plans.cleansing import HOST_KEY, merge_hosts
from rentmart.plans.mart import build_mart_host
from rentmart.schemas import CLEANSED_HOST_SCHEMA
from rentmart.sources.tables import stream_table
from rentmart.sources.versioned import KeyedTable
from rentmart.sources.workspace import new_workspace
from rentmart.streaming.runner import start_stream


class HostStream:
    """Runs the batch job's deduplication and merge logic as stateful streaming operators."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(spark, f"{path}/host", CLEANSED_HOST_SCHEMA, HOST_KEY)

    def start(
        self, listings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        hosts = deduplicate_within_batches(
            listings.select(
                "market", "host_id", "host_name", "calculated_host_listings_count"
            )
        )
        return start_stream(
            merge_hosts(build_mart_host(hosts)), self.path, self.apply, trigger_interval
        )

    def apply(self, changed_hosts: DataFrame, batch_id: int) -> None:
        self.table.upsert(changed_hosts)

    def result(self) -> DataFrame:
        return self.table.read()


def run_stream_host_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available listing snapshots into the cleansed host table and return it."""
    job = HostStream(spark, new_workspace(spark))
    job.start(stream_table(spark, data_dir, "listings")).awaitTermination()
    return job.result()
