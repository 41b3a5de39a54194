"""Queries that run each corpus operator on the tables in a data directory, hashing long outputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    isnull,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from rentmart.llm.backoff import compute_backoff_scores
from rentmart.llm.chat import (
    format_conversations,
    parse_turns,
    wrap_text_turns,
    extract_loss_text,
)
from rentmart.llm.corpus import read_corpus_table, read_documents
from rentmart.llm.decontamination import find_contamination
from rentmart.llm.jaccard import JaccardJoin
from rentmart.llm.mixing import describe_documents, sample_mixture
from rentmart.llm.quality import evaluate_documents
from rentmart.llm.repeats import RepeatFinder
from rentmart.llm.secrets import BASE_RULES, find_secrets
from rentmart.llm.token_store import TokenStore
from rentmart.llm.toxicity import learn_lexicon, score_toxicity
from rentmart.sources.workspace import new_workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7


def run_raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a rebalanced sample of half the tokens; return each document's probability and outcome."""
    return sample_mixture(describe_documents(read_documents(spark, data_dir)))


def run_lexicon_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "hits",
    )


def run_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leave-one-out trigram score."""
    return compute_backoff_scores(read_documents(spark, data_dir))


def run_token_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's location and checksum."""
    return store_and_verify_tokens(read_documents(spark, data_dir))


def store_and_verify_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to the shared workspace and read back per-document metadata and checksums.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore.write(docs, new_workspace(docs.sparkSession), tokenizer_path)
    checksums = store.token_ids().select("doc_id", crc32("ids").alias("ids_crc32"))
    return store.documents().join(checksums, "doc_id")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def run_host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and filtering decision."""
    evaluated_docs = evaluate_documents(read_documents(spark, data_dir))
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    return evaluated_docs.select(
        *leading_cols.split(), *evaluated_docs.drop(*leading_cols.split()).columns
    )


def run_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 0.9 Jaccard similarity on 3-word shingles."""
    return JaccardJoin(shingle_words=3, similarity=0.9).components(
        read_documents(spark, data_dir)
    )


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later copies of passages of at least 100 bytes and summarize the result per document."""
    return (
        RepeatFinder()
        .remove_repeats(read_documents(spark, data_dir))
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - length("kept")).alias("n_removed"),
            size("removed").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def verify_chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse them back and return digests per conversation.

    SHA-256 digests of separate chunks can't be combined, so this check, unlike formatting, needs
    each conversation's text in one value. Only conversations split into chunks are shuffled again.
    """
    chunks = format_conversations(wrap_text_turns(conversations))
    chunk_struct = struct(isnull("first_turn"), "first_turn", "text", "loss_spans")
    grouped_chunks = chunks.filter("NOT is_whole").groupBy("conv_id")
    reassembled = grouped_chunks.agg(
        sort_array(collect_list(chunk_struct)).alias("pieces")
    )
    complete = reassembled.union(
        chunks.filter("is_whole").select("conv_id", array(chunk_struct))
    )
    loss_texts = transform(
        "pieces", lambda chunk: extract_loss_text(chunk.text, chunk.loss_spans)
    )
    formatted = array_join("pieces.text", "")
    parsed = complete.select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(loss_texts, "").alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
