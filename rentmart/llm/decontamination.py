"""Detect benchmark contamination in training documents by n-gram matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from rentmart.llm.phrase_index import PhraseIndex, extract_words
from rentmart.sources.workspace import checkpoint, scratch_folder

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 2,
) -> DataFrame:
    """Run ``build_contamination_report`` against a temporary phrase index of the documents."""
    with scratch_folder(docs.sparkSession) as index_dir:
        index = PhraseIndex.write(docs, index_dir)
        return checkpoint(
            build_contamination_report(index, benchmark, ngram_size, slack)
        )


def build_contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slack: int = 2,
) -> DataFrame:
    """Return n_words, n_hit, item_ids, near_item_ids and contaminated for each indexed document.

    Each benchmark item (item_id, text) is split into n-grams of ``ngram_size`` words. A shorter
    item yields one n-gram, and a null or wordless text yields none. ``n_hit`` counts the document's
    words covered by exact matches, and ``item_ids`` lists the matched items as sorted strings.
    ``near_item_ids`` lists items that match only with words displaced by up to ``slack`` positions,
    for example after a minor edit.

    Duplicate items count once. An item with a null id contributes to ``n_hit`` but isn't listed.
    Other columns are ignored.
    """
    ngrams = _extract_item_ngrams(benchmark, ngram_size)
    matches = checkpoint(index.search(ngrams.drop("item_id").distinct(), slack))
    is_exact = col("distance") == 0

    word_position = explode(sequence("start", col("start") + col("length") - 1)).alias(
        "word"
    )
    matched_words = matches.filter(is_exact).select("doc_id", word_position)
    hit_counts = matched_words.groupBy("doc_id").agg(
        count_distinct("word").alias("n_hit")
    )
    matched_items = (
        matches.join(ngrams.select("phrase_id", "item_id").distinct(), "phrase_id")
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(when(is_exact, col("item_id")))).alias("item_ids"),
            sort_array(collect_list(when(~is_exact, col("item_id")))).alias(
                "near_item_ids"
            ),
        )
    )
    return (
        index.lengths()
        .join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            *[
                coalesce(name, array()).alias(name)
                for name in ("item_ids", "near_item_ids")
            ],
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _extract_item_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return (item_id, phrase_id, words) per n-gram; phrase_id is a 64-bit hash of the words."""
    words = extract_words(col("text")).alias("words")
    items = benchmark.select(col("item_id").cast("string"), words)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        items.select("item_id", explode(ngrams).alias("words"))
        .filter(size("words") > 0)
        .select("item_id", xxhash64("words").alias("phrase_id"), "words")
    )
