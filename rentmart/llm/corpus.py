"""Corpus table readers and deduplication on the ``doc_id`` key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from rentmart.operators.joins import broadcast_if_small
from rentmart.sources.filesystem import Folder
from rentmart.sources.workspace import checkpoint

# Tables below this size have too few row groups to use all cores and are cheap to repartition.
REPARTITION_THRESHOLD_BYTES = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is small."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if (
        Folder(spark, f"{data_dir}/documents.parquet").size()
        < REPARTITION_THRESHOLD_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``doc_id``, with the id and the given columns (all columns by default).

    Rows with a null id can't be referenced and are dropped. Among duplicates, the row whose text
    sorts last is kept, with ties broken by the other columns. Only the ids are shuffled unless
    duplicates exist.
    """
    df = docs.select("doc_id", *columns) if columns else docs
    df = df.filter(col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return df
    row_struct = struct(*[f"`{name}`" for name in df.columns])
    max_row = max_by(row_struct, struct("text", to_json(row_struct)))
    return df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving the column order."""
    excluded_ids = broadcast_if_small(checkpoint(excluded_docs.select("doc_id")))
    return docs.join(excluded_ids, "doc_id", "left_anti").select(
        *[f"`{name}`" for name in docs.columns]
    )
