"""Streaming ingestion of delivered CSV files into the staging tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rentmart.concurrency import run_concurrently
from rentmart.plans.staging import (
    register_staging_tables,
    bind_staging_to_feed,
    build_file_audit,
    create_record_reader,
    write_staged,
)
from rentmart.schemas import ENTITIES, Entity
from rentmart.sources.landing import watch_files, escape_glob
from rentmart.sources.tables import stream_table
from rentmart.sources.warehouse import Warehouse
from rentmart.sources.workspace import cached
from rentmart.streaming.runner import start_stream


class StagingStream:
    """Appends each delivered file to the staging tables exactly once.

    Writes are idempotent: each micro-batch has its own table directories, which a replay
    overwrites. A warehouse supports only one feed: ``start``, ``watch``, or the batch load.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.path = warehouse.folder("staging_stream")
        self._for_each(ENTITIES, partial(register_staging_tables, warehouse))

    def start(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of the deliveries table, which holds one file per row."""
        bind_staging_to_feed(self.warehouse, "deliveries_stream")
        return start_stream(deliveries, self.path, self.apply, trigger_interval)

    def watch(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Follow a landing folder."""
        bind_staging_to_feed(self.warehouse, "landing_stream")
        files = watch_files(self.warehouse.spark, landing_dir)
        return start_stream(files, self.path, self.apply_landed, trigger_interval)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        def load_entity(entity: Entity) -> None:
            entity_df = deliveries.filter(col("entity") == entity.name)
            write_staged(
                self.warehouse,
                entity,
                create_record_reader(entity).from_contents(entity_df),
                batch_id,
            )

        with cached(deliveries):
            batch_entities = (
                deliveries.select("entity")
                .filter(col("entity").isin(*ENTITIES))
                .distinct()
            )
            self._for_each(
                [row.entity for row in batch_entities.collect()], load_entity
            )

    def apply_landed(self, files: DataFrame, batch_id: int) -> None:
        # Safe to collect: only entity names and paths, bounded by the stream's files-per-batch limit.
        file_rows = (
            files.filter(col("entity").isin(*ENTITIES))
            .select("entity", "path")
            .collect()
        )

        def load_entity(entity: Entity) -> None:
            paths = [
                escape_glob(file.path)
                for file in file_rows
                if file.entity == entity.name
            ]
            records = create_record_reader(entity).from_files(
                self.warehouse.spark, paths
            )
            write_staged(self.warehouse, entity, records, batch_id)

        self._for_each({file.entity for file in file_rows}, load_entity)

    def result(self) -> DataFrame:
        """Return the audit table of loaded files."""
        return build_file_audit(self.warehouse)

    def _for_each(
        self, entity_names: Iterable[str], action: Callable[[Entity], None]
    ) -> None:
        run_concurrently(
            self.warehouse.spark,
            [partial(action, ENTITIES[name]) for name in entity_names],
        )


def run_stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into staging and return the audit table, one row per file."""
    job = StagingStream(Warehouse.scratch(spark))
    job.start(stream_table(spark, data_dir, "csv_deliveries")).awaitTermination()
    return job.result()
