"""Score documents with stupid backoff (Brants et al., 2007) over partitioned count tables.

No task loads the full model. For each order, documents are exploded into n-grams, which are
hash-partitioned, aggregated into a count table and joined with that table within each partition.
The counts are then joined back to the documents, where the per-word log scores are summed.

Rows store arrays because a corpus has several n-grams per word. Documents are batched into blocks,
and each block pre-aggregates its n-gram counts before the shuffle so that frequent phrases don't
cause partition skew. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from rentmart.concurrency import get_shuffle_partitions
from rentmart.llm.corpus import deduplicate_by_id
from rentmart.llm.texts import (
    Columns,
    RangeHasher,
    TextBlock,
    ddl_to_arrow_schema,
    map_texts,
    lengths_to_parent_indices,
    expand_ranges,
    find_run_starts,
)
from rentmart.sources.workspace import checkpoint

WORD_BLOCK_BYTES = 4 << 20
NGRAMS_PER_PARTITION = 1_000_000

BLOCKS_SCHEMA = "block bigint, doc_ids array<bigint>, lengths binary, vocabulary binary, words binary"
NGRAMS_SCHEMA = "partition bigint, block bigint, ngrams binary, counts binary"
COUNTS_SCHEMA = "partition bigint, ngrams binary, counts binary"
JOINED_COUNTS_SCHEMA = "partition bigint, block bigint, counts binary"
SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, n_backoffs bigint, n_unseen bigint"


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
) -> DataFrame:
    """Return n_words, ``log10_score``, n_backoffs, n_unseen and ``perplexity`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A word's score is the count of the
    longest known n-gram ending in that word divided by the count of its context, multiplied by
    ``alpha`` for each context word dropped. An out-of-vocabulary word backs off once more and gets
    a count of 1. Words at the start of a document use the shorter context available.

    Counts come from all of ``training``. If it is omitted, scoring is leave-one-out, so a document
    can't inflate its own score. Null or empty text has a score of 0 and null perplexity.
    IDs are handled by ``deduplicate_by_id``, and extra columns are ignored.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError(
            "The order must be at least 1, and alpha above 0 and at most 1"
        )
    leave_one_out = training is None
    blocks = _build_word_blocks(docs)
    train_blocks = blocks if leave_one_out else _build_word_blocks(training)
    total_words = _count_total_words(train_blocks)
    max_words = (
        total_words if leave_one_out else max(total_words, _count_total_words(blocks))
    )
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(max_words / NGRAMS_PER_PARTITION),
    )

    joined = []
    for n in range(order, 0, -1):
        ngrams = _explode_ngrams(blocks, n, n_partitions)
        train_ngrams = (
            ngrams if leave_one_out else _explode_ngrams(train_blocks, n, n_partitions)
        )
        # In leave-one-out mode, singleton n-grams have an effective count of 0 and can be pruned.
        count_table = _build_count_table(
            train_ngrams, at_least=2 if leave_one_out else 1
        )
        joined.append(
            checkpoint(_join_counts(ngrams, count_table)).withColumn("n", lit(n))
        )

    schema = ddl_to_arrow_schema(SCORES_SCHEMA)

    def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.table(
            _score_block(block, counts, total_words, leave_one_out, order, alpha),
            schema,
        )

    by_block = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, joined).groupBy("block")
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return by_block.applyInArrow(sum_scores, SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Batch documents into blocks and dictionary-encode each block's word hashes."""

    def encode(block: TextBlock) -> Columns:
        words = block.words()
        encoded = pa.array(block.word_hashes(words, lower=True)).dictionary_encode()
        doc_ids = block.rows["doc_id"].to_pylist()
        return {
            "block": doc_ids[:1],
            "doc_ids": [doc_ids],
            "lengths": [_pack(words.counts)],
            "vocabulary": [_pack(encoded.dictionary.to_numpy())],
            "words": [_pack(encoded.indices.to_numpy())],
            "n_words": [len(encoded)],
        }

    texts = deduplicate_by_id(docs, "text")
    schema = f"{BLOCKS_SCHEMA}, n_words bigint"
    return checkpoint(map_texts(texts, encode, schema, block_bytes=WORD_BLOCK_BYTES))


def _count_total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


class _BlockWords:
    """A deserialised word block."""

    def __init__(self, block: pa.Table | pa.RecordBatch):
        self.lengths = _unpack(block["lengths"]).view(np.int64)
        self.places = expand_ranges(np.zeros_like(self.lengths), self.lengths)
        self._hasher = RangeHasher(
            _unpack(block["vocabulary"])[_unpack(block["words"])]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word position and the hash of each n-gram."""
        ends = np.flatnonzero(self.places >= n - 1)
        return ends, self._hasher.sliding(n)[ends - (n - 1)]


def _explode_ngrams(blocks: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Return the sorted distinct n-grams and their counts for each block and hash partition."""
    schema = ddl_to_arrow_schema(NGRAMS_SCHEMA)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            ngrams, counts = np.unique(
                _BlockWords(block).ngrams(n)[1], return_counts=True
            )
            partition_ids = (((ngrams >> 32) * np.uint64(n_partitions)) >> 32).view(
                np.int64
            )
            run_starts = find_run_starts(partition_ids)
            columns = {
                "partition": partition_ids[run_starts],
                "block": block["block"].to_pylist() * len(run_starts),
                "ngrams": [_pack(part) for part in np.split(ngrams, run_starts)[1:]],
                "counts": [_pack(part) for part in np.split(counts, run_starts)[1:]],
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    return blocks.mapInArrow(explode, NGRAMS_SCHEMA)


def _build_count_table(ngrams: DataFrame, at_least: int) -> DataFrame:
    """Return the sorted n-grams and their corpus-wide counts for each hash partition."""
    schema = ddl_to_arrow_schema(COUNTS_SCHEMA)

    def sum_counts(group: pa.Table) -> pa.Table:
        hashes = _unpack(group["ngrams"])
        sort_order = np.argsort(hashes)
        run_starts = find_run_starts(hashes[sort_order])
        counts = np.add.reduceat(_unpack(group["counts"])[sort_order], run_starts)
        meets_threshold = counts >= at_least
        columns = {
            "partition": group["partition"][:1],
            "ngrams": [_pack(hashes[sort_order[run_starts[meets_threshold]]])],
            "counts": [_pack(counts[meets_threshold])],
        }
        return pa.table(columns, schema)

    return ngrams.groupBy("partition").applyInArrow(sum_counts, COUNTS_SCHEMA)


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join n-grams to the count table within each hash partition, using 0 if unmatched."""
    schema = ddl_to_arrow_schema(JOINED_COUNTS_SCHEMA)

    def join_partition(left: pa.Table, right: pa.Table) -> pa.Table:
        hashes = np.append(_unpack(right["ngrams"]), ~np.uint64(0))
        counts = np.append(_unpack(right["counts"]), np.uint64(0))
        joined_counts = []
        for packed in left["ngrams"]:
            join_keys = _unpack([packed])
            indices = np.searchsorted(hashes, join_keys)
            joined_counts.append(
                _pack(counts[indices] * (hashes[indices] == join_keys))
            )
        return pa.table(
            [left["partition"], left["block"], joined_counts], schema=schema
        )

    by_partition = ngrams.groupBy("partition").cogroup(count_table.groupBy("partition"))
    return by_partition.applyInArrow(join_partition, JOINED_COUNTS_SCHEMA)


def _score_block(
    block: pa.Table,
    joined: pa.Table,
    total_words: int,
    leave_one_out: bool,
    order: int,
    alpha: float,
) -> Columns:
    words = _BlockWords(block)
    doc_idx = lengths_to_parent_indices(words.lengths)
    n_docs = len(words.lengths)
    joined = joined.sort_by("partition")

    context_counts = np.maximum(total_words - words.lengths * leave_one_out, 1)[doc_idx]
    ratio = 1 / context_counts
    match_order = np.zeros(len(doc_idx), np.int64)
    for n in range(1, order + 1):
        ends, hashes = words.ngrams(n)
        ngram_idx = np.unique(hashes, return_inverse=True)[1]
        counts = np.zeros(len(doc_idx), np.int64)
        counts[ends] = _unpack(joined["counts"].filter(joined["n"].to_numpy() == n))[
            ngram_idx
        ]
        if leave_one_out:
            pair_keys = ngram_idx * n_docs + doc_idx[ends]
            _, pair_idx, pair_counts = np.unique(
                pair_keys, return_inverse=True, return_counts=True
            )
            counts[ends] -= pair_counts[pair_idx]
        seen = np.flatnonzero(counts > 0)
        ratio[seen], match_order[seen] = (
            counts[seen] / np.maximum(context_counts[seen], counts[seen]),
            n,
        )
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(words.places + 1, order) - match_order
    return {
        "doc_id": block["doc_ids"][0].values,
        "n_words": words.lengths,
        "log10_score": np.bincount(
            doc_idx, np.log10(ratio) + backoffs * math.log10(alpha), n_docs
        ),
        "n_backoffs": np.bincount(doc_idx, backoffs, n_docs).astype(np.int64),
        "n_unseen": np.bincount(doc_idx[match_order == 0], minlength=n_docs),
    }


def _pack(values: np.ndarray) -> bytes:
    """Pack non-negative integers into byte planes to aid compression, omitting zero high planes."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def _unpack(column) -> np.ndarray:
    """Decode a column of packed values into a single integer array, preserving order."""
    packed = [np.frombuffer(value.as_buffer(), np.uint8) for value in column]
    planes = [data[1:].reshape(int(data[0]), -1) for data in packed]
    values = np.zeros((sum(part.shape[1] for part in planes), 8), np.uint8)
    offset = 0
    for part in planes:
        for byte, plane in enumerate(part):
            values[offset : offset + len(plane), byte] = plane
        offset += part.shape[1]
    return values.view("<u8").ravel()
