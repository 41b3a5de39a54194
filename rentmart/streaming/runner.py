"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from rentmart.concurrency import SHUFFLE_PARTITIONS, get_shuffle_partitions

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    # Tracking the row count would cost an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_batch_timestamp() -> Column:
    """Return the micro-batch start time in epoch millis. Spark logs it, so it is stable on replay.

    An updated group's max timestamp is that of the current batch, so a value whose min timestamp
    equals it is new. This lets built-in aggregates detect what a batch changed. It assumes that
    the clock is never set back past the start of the previous batch.
    """
    return unix_millis(current_timestamp())


def start_stream(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass new and updated rows to ``process_batch(df, batch_id)``, checkpointing under ``path``.

    The query stops after processing all available input, unless a ``trigger_interval`` such as
    '5 minutes' is given. When restarted on the same path, it resumes from the checkpoint and may
    replay its last batch. State is kept off-heap in RocksDB unless the session configures a state
    store provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    spark = stream.sparkSession
    # A query copies the session config when it starts.
    with _use_conf_defaults(
        spark,
        {**STATE_STORE_CONF, SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))},
    ):
        return writer.start()


@contextmanager
def _use_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set in the session config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
