"""Readers for the typed input tables, each a ``<name>.parquet`` file or folder in ``data_dir``.

Batch queries can pass a warehouse as ``data_dir`` to read its staging tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmart.operators.reshape import conform
from rentmart.schemas import INPUT_SCHEMAS
from rentmart.sources.warehouse import STAGING, Warehouse

# By default, a file stream ignores files over a week older than the newest file it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str | Warehouse, name: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    if isinstance(data_dir, Warehouse):
        return _read_staged(data_dir, name)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str | Warehouse, *names: str
) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_drifted_table(
    spark: SparkSession, data_dir: str | Warehouse, name: str
) -> DataFrame:
    """Read a table whose column types may have drifted and cast it to the declared schema."""
    if isinstance(data_dir, Warehouse):
        return _read_staged(data_dir, name)
    return conform(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream with its declared schema, processing each new file once."""
    # The braces make the path a glob; a plain path would have to be a folder.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**ALL_FILES_OPTIONS, maxFilesPerTrigger=files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def _read_staged(warehouse: Warehouse, name: str) -> DataFrame:
    """Read staged rows with delivery time as ``scraped_at``, dropping any with a null market."""
    columns = INPUT_SCHEMAS[name].names
    df = warehouse.read(STAGING, name).withColumnRenamed("delivered_at", "scraped_at")
    return (df.filter("market IS NOT NULL") if "market" in columns else df).selectExpr(
        *columns
    )
