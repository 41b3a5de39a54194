"""Five-stage pipeline that turns raw documents into a training token store.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
workspace, so losing an executor only requires recomputing the current stage.
Every stage accepts empty tables, nulls and extra columns; filtering stages preserve all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmart.llm.corpus import (
    deduplicate_by_id,
    read_corpus_table,
    read_documents,
    exclude_documents,
)
from rentmart.llm.decontamination import find_contamination
from rentmart.llm.jaccard import JaccardJoin
from rentmart.llm.mixing import describe_documents, sample_mixture
from rentmart.llm.quality import evaluate_documents
from rentmart.llm.queries import store_and_verify_tokens
from rentmart.sources.workspace import new_workspace


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule (e.g. null or empty text) or have a blocked host.

    Like every stage, this deduplicates by ID and drops rows with a null ID.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, evaluate_documents(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Documents with no words are not clustered and are always kept.
    """
    docs = deduplicate_by_id(docs)
    components = JaccardJoin().components(docs)
    return exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    docs = deduplicate_by_id(docs)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = find_contamination(docs, benchmark, slack=0)
    return exclude_documents(docs, report.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across source, language and topic.

    A null source or language is treated as a separate category.
    """
    docs = deduplicate_by_id(docs)
    sample_flags = sample_mixture(describe_documents(docs))
    return exclude_documents(docs, sample_flags.filter(~col("sampled")))


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token store and return each document's location and checksum."""
    return store_and_verify_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    workspace_dir = new_workspace(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace_dir}/{name}")
        docs = spark.read.parquet(f"{workspace_dir}/{name}")
    return docs
