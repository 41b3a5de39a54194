"""On-disk storage for a tokenized corpus, compressed per shard with Re-Pair.

A store is a directory with two Parquet tables. ``shards`` has one row per run of documents sorted
by id: their ids and token offsets, and the grammar of their tokens as little-endian arrays.
``offsets`` holds each shard's start offset in the global token stream. The rules' expansion lengths
let a reader decode any range of a shard without expanding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode, spark_partition_id

from rentmart.concurrency import get_shuffle_partitions
from rentmart.llm.corpus import deduplicate_by_id
from rentmart.llm.grammar import Grammar, compress
from rentmart.llm.texts import (
    Columns,
    TextBlock,
    build_binary_array,
    lengths_to_offsets,
    broadcast_with_code,
    map_texts,
)
from rentmart.llm.tokenizing import END_BYTE, BlockEncoder
from rentmart.operators.ranking import with_running_total

SHARD_TEXT_BYTES = 2 << 20
SHARDS_SCHEMA = (
    "first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, doc_bounds array<bigint>, "
    "n_tokens bigint, terminals int, symbol_bytes int, rules binary, lengths binary, "
    "sequence binary"
)
# Rows are about 1 MB each. Small row groups limit reader memory and allow row group skipping.
SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}
FULL_ID_RANGE = range(-(1 << 63), 1 << 63)


class TokenStore:
    """The token ids of a corpus, stored in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int = 0,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        max_rules: int | None = None,
    ) -> TokenStore:
        """Encode every text without special tokens, append ``eos_id`` and write a new store.

        A null or empty text encodes to just ``eos_id``, and a very long text fills a whole shard.
        Documents are deduplicated with ``deduplicate_by_id``, and other columns are ignored. Fails
        if the store exists. ``offsets`` is written last, so its presence marks a complete store.
        """
        store = cls(docs.sparkSession, path)
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        # Workers reuse broadcast values across tasks, which preserves the encoder's piece cache.
        encoder = broadcast_with_code(store.spark, BlockEncoder(tokenizer_json, eos_id))

        def encode_shard(block: TextBlock) -> Columns:
            token_ids, token_counts = encoder.value.encode(block)
            grammar = compress(token_ids, encoder.value.n_ids, max_rules)
            doc_ids = block.rows["doc_id"].to_pylist()
            return {
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "doc_ids": [doc_ids],
                "doc_bounds": [lengths_to_offsets(token_counts)],
                "n_tokens": [len(token_ids)],
                "terminals": [grammar.terminals],
                "symbol_bytes": [grammar.sequence.itemsize],
                "rules": [grammar.rules.tobytes()],
                "lengths": [grammar.lengths.tobytes()],
                "sequence": [grammar.sequence.tobytes()],
            }

        sorted_docs = (
            deduplicate_by_id(docs, "text")
            .repartitionByRange(get_shuffle_partitions(store.spark), "doc_id")
            .sortWithinPartitions("doc_id")
        )
        shards = map_texts(
            sorted_docs,
            encode_shard,
            SHARDS_SCHEMA,
            block_bytes=shard_text_bytes,
            end=END_BYTE,
        )
        numbered_shards = shards.withColumn("file_number", spark_partition_id())
        numbered_shards.write.options(**SHARD_WRITE_OPTIONS).parquet(f"{path}/shards")

        shard_sizes = store.shards().select("file_number", "first_doc_id", "n_tokens")
        offsets = with_running_total(
            shard_sizes, [], "first_doc_id", "n_tokens", col("file_number")
        )
        shard_start = col("total_before").alias("shard_start")
        offsets.select("first_doc_id", shard_start).write.parquet(f"{path}/offsets")
        return store

    def shards(self) -> DataFrame:
        return self.spark.read.schema(f"{SHARDS_SCHEMA}, file_number int").parquet(
            f"{self.path}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each document's global token offset (``start``) and ``n_tokens`` without decoding."""
        offsets = self.spark.read.parquet(f"{self.path}/offsets")
        doc_start, doc_end = (get("doc_bounds", col("place") + i) for i in (0, 1))
        return (
            self.shards()
            .join(offsets, "first_doc_id")
            .select(
                "shard_start",
                "doc_bounds",
                posexplode("doc_ids").alias("place", "doc_id"),
            )
            .select(
                "doc_id",
                (col("shard_start") + doc_start).alias("start"),
                (doc_end - doc_start).alias("n_tokens"),
            )
        )

    def token_ids(
        self, min_doc_id: int = FULL_ID_RANGE[0], max_doc_id: int = FULL_ID_RANGE[-1]
    ) -> DataFrame:
        """Return token ``ids`` as little-endian uint32 for each document in an inclusive id range.

        Only overlapping shards are read, and only the requested part of each is decoded.
        """

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_struct_array()):
                doc_ids = shard["doc_ids"].values.to_numpy()
                low = doc_ids.searchsorted(min_doc_id)
                high = doc_ids.searchsorted(max_doc_id, "right")
                offsets = shard["doc_bounds"].values.to_numpy()[low : high + 1]
                ids = _deserialize_grammar(shard).expand(offsets[0], offsets[-1])
                ids_per_doc = build_binary_array(ids, offsets - offsets[0]).cast(
                    pa.binary()
                )
                yield pa.record_batch({"doc_id": doc_ids[low:high], "ids": ids_per_doc})

        overlaps_range = (col("last_doc_id") >= min_doc_id) & (
            col("first_doc_id") <= max_doc_id
        )
        return (
            self.shards()
            .filter(overlaps_range)
            .mapInArrow(decode_shards, "doc_id bigint, ids binary")
        )


def _deserialize_grammar(shard: pa.StructScalar) -> Grammar:
    symbol_dtype = f"<u{shard['symbol_bytes'].as_py()}"
    return Grammar(
        shard["terminals"].as_py(),
        np.frombuffer(shard["rules"].as_py(), symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"].as_py(), "<u4"),
        np.frombuffer(shard["sequence"].as_py(), symbol_dtype),
    )
