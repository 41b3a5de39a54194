"""A positional inverted index of a corpus, with phrase and proximity search, all in Spark SQL.

The index is partitioned by document, as in search engines: each task sorts its documents' postings
by term and writes them as one segment. This needs no shuffle and spreads frequent terms across all
segments. A search starts from each phrase's rarest term, converts that term's postings to candidate
start positions, and intersects them with the postings of the other terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from rentmart.llm.corpus import deduplicate_by_id
from rentmart.operators.joins import broadcast_if_small, join_aggregate
from rentmart.sources.workspace import checkpoint

# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Sentinel appended to every document, so its position gives the document length.
END_OF_TEXT = ""
POSTINGS_SCHEMA = "term bigint, doc_id bigint, position int"
# Sorted terms and increasing integers compress well with Parquet v2 delta encodings.
SEGMENT_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


def extract_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


class PhraseIndex:
    """Postings (term, doc_id, position) for every word in a corpus, stored in a shared directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word of every document and write the postings to a new directory.

        Null text is treated as empty, ids follow ``deduplicate_by_id``, and other columns are ignored.
        """
        words = concat(extract_words(col("text")), array(lit(END_OF_TEXT)))
        (
            deduplicate_by_id(docs, "text")
            .select(
                col("doc_id").cast("long"), posexplode(words).alias("position", "word")
            )
            .select(_term(col("word")).alias("term"), "doc_id", "position")
            .sortWithinPartitions("term")
            .write.options(**SEGMENT_WRITE_OPTIONS)
            .parquet(path)
        )
        return cls(docs.sparkSession, path)

    def lengths(self) -> DataFrame:
        """Return (doc_id, n_words) for every indexed document."""
        sentinels = self.postings.filter(col("term") == _term(lit(END_OF_TEXT)))
        return sentinels.select("doc_id", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Return (phrase_id, doc_id, start, length, distance) for each match of (phrase_id, words).

        With the phrase aligned on its rarest term, every term must be within ``slack`` of its
        expected position. ``distance`` is the largest displacement, or 0 for an exact match.
        """
        terms = checkpoint(self._ranked_terms(phrases))
        rarest = broadcast_if_small(terms.filter(col("rarity") == 1).drop("rarity"))
        candidates = self.postings.join(rarest, "term").select(
            "phrase_id",
            "doc_id",
            (col("position") - col("offset")).alias("start"),
            "length",
        )
        # Prune with the second-rarest term, so frequent terms are read only for the few documents left.
        second_rarest = terms.filter(col("rarity") == least(lit(2), "length"))
        hits = _intersect_postings(
            candidates,
            second_rarest,
            _filter_postings(self.postings, second_rarest, "term"),
            slack,
        )
        pruned_candidates = checkpoint(hits.select(*candidates.columns).distinct())
        postings = _filter_postings(
            _filter_postings(self.postings, pruned_candidates, "doc_id"), terms, "term"
        )
        return (
            _intersect_postings(pruned_candidates, terms, postings, slack)
            .groupBy(*candidates.columns, "offset")
            .agg(F.min("displacement").alias("displacement"))
            .groupBy(*candidates.columns)
            .agg(count("*").alias("found"), F.max("displacement").alias("distance"))
            .filter(col("found") == col("length"))
            .drop("found")
        )

    def _ranked_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their offset and ``rarity`` rank (1 is the rarest)."""
        terms = checkpoint(
            phrases.select(
                "phrase_id",
                size("words").alias("length"),
                posexplode(transform("words", _term)).alias("offset", "term"),
            )
        )
        frequencies = (
            _filter_postings(self.postings, terms, "term").groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        rarity = row_number().over(rarity_window).alias("rarity")
        return join_aggregate(terms, frequencies, ["term"], "left").select(
            *terms.columns, rarity
        )


def _term(word: Column) -> Column:
    """Return the 64-bit hash of a word after lowercasing only its ASCII letters."""
    is_ascii = length(word) == octet_length(word)
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowercased))


def _filter_postings(
    postings: DataFrame, filter_df: DataFrame, join_key: str
) -> DataFrame:
    distinct_keys = broadcast_if_small(
        checkpoint(filter_df.select(join_key).distinct())
    )
    return postings.join(distinct_keys, join_key, "left_semi")


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Return one row per candidate, phrase term and posting within ``slack`` of its expected position."""
    # Join on position buckets to avoid a quadratic blowup when a word is frequent in one document.
    bucket_width = 4 * slack + 1
    expected = col("start") + col("offset")
    buckets = sequence(
        *[floor((expected + shift) / bucket_width) for shift in (-slack, slack)]
    )
    phrase_terms = broadcast_if_small(terms.select("phrase_id", "offset", "term"))
    probes = candidates.join(phrase_terms, "phrase_id").withColumn(
        "stretch", explode(buckets)
    )
    bucketed_postings = postings.withColumn(
        "stretch", floor(col("position") / bucket_width)
    )
    return (
        probes.join(bucketed_postings, ["doc_id", "stretch", "term"])
        .withColumn("displacement", F.abs(col("position") - expected))
        .filter(col("displacement") <= slack)
    )
