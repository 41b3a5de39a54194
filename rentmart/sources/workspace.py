"""Scratch space and checkpoints in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rentmart.concurrency import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_conf_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access and that survives executor loss.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rentmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique workspace path in the shared folder."""
    return f"{get_shared_folder(spark)}/rentmart_{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary workspace that is deleted on exit and must not be read afterwards."""
    folder = new_workspace(spark)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss.

    Upstream shuffle files are never read again, so Spark is configured to delete them immediately
    instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    # A DataFrame captures this config on creation, so the session value can be restored right away.
    with _conf_lock:
        original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)
    return df_with_cleanup.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
