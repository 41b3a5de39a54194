"""Exact substring deduplication: find and remove the maximal repeats in a corpus.

The suffix array is sharded and includes only suffixes at which a maximal repeat can start:

1. Each window of ``min_length`` bytes selects its minimum-hash substring (minimizer) as its
   *anchor*, so equal windows have equal anchors. Adjacent windows sharing an anchor form a *segment*.
2. A segment whose anchor is unique in the corpus cannot repeat. If all segments of an anchor have
   the same left context, repeats may span them but cannot start there. The remaining anchors and
   their segments are *candidates* for the start of a repeat (the ``opens`` column).
3. Each candidate segment sends a *slice* of text, extending as far as it may repeat, to its anchor's
   shard. Each shard sorts its suffixes and scans the interval tree for maximal repeats.

Removal only has to cover the repeats, so a slice ends where the next one starts. A skewed anchor,
with too much text for one task, is salted across several shards. The first occurrence of each
window within such a shard is then compared across shards by digest.

Listing repeats requires their full length. Suffixes are sharded by their *stem*, the prefix they
are known to share, and those that match on all bytes read so far are extended in another pass.
A stem too large for one task is partitioned into longer stems around a pivot suffix.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    md5,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rentmart.concurrency import get_shuffle_partitions
from rentmart.llm.corpus import deduplicate_by_id
from rentmart.llm.suffix_array import DIVERSE, EnhancedSuffixArray, common_prefix_length
from rentmart.llm.texts import (
    Columns,
    RangeHasher,
    TextBlock,
    ddl_to_arrow_schema,
    map_texts,
    lengths_to_parent_indices,
    expand_ranges,
    find_run_starts,
    iter_text_blocks,
)
from rentmart.operators.joins import broadcast_if_small, join_aggregate
from rentmart.sources.workspace import checkpoint, new_workspace

SHARD_BYTES = 4 << 20
# Hashing uses several arrays with 8 bytes per input byte; at this size they fit in the CPU cache.
HASH_BLOCK_BYTES = 1 << 15
# Each pass reads this multiple of the suffixes' known common prefix length.
LOOKAHEAD_GROWTH_FACTOR = 4

SEGMENTS_SCHEMA = "doc_id bigint, first int, windows int, anchor bigint, context bigint"
SLICES_SCHEMA = (
    "anchor bigint, doc_id bigint, start int, windows int, before int, text binary"
)
REPEAT_SPANS_SCHEMA = "doc_id bigint, start int, length int, unsettled binary"
POSITIONS_SCHEMA = "stem bigint, known int, doc_id bigint, start int, before int"
SUFFIXES_SCHEMA = f"{POSITIONS_SCHEMA}, reach bigint, crowded boolean, text binary"
MATCHES_SCHEMA = "repeat_id binary, doc_id bigint, start int, length int, before int, is_whole boolean"
STEM_KEY = ["stem", "known"]
DEDUPLICATED_TEXT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"


@dataclass(frozen=True)
class RepeatFinder:
    """Finds substrings of at least ``min_length`` UTF-8 bytes that occur more than once.

    Occurrences may overlap but never span documents. Null text is treated as empty, ids follow
    ``deduplicate_by_id``, and other columns are ignored.
    """

    min_length: int = 100
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.min_length < 1:
            raise ValueError("A repeat needs at least one byte")

    def occurrences(self, docs: DataFrame, reach: int = 1000) -> DataFrame:
        """Return (repeat_id, doc_id, start, length) for every occurrence of every maximal repeat.

        ``repeat_id`` is the MD5 digest of the repeated bytes. ``reach`` is the number of bytes read
        per suffix in the first pass. Neither it nor ``shard_bytes`` affects the result.
        """
        texts = deduplicate_by_id(docs, "text")
        segments = self._shared_segments(texts)
        explode = partial(_explode_opening_windows, min_length=self.min_length)
        positions = checkpoint(
            map_texts(
                texts.join(segments, "doc_id"),
                explode,
                POSITIONS_SCHEMA,
                segments.columns,
            )
        )
        complete_matches = []
        while True:
            matches = checkpoint(
                self._match(self._read_suffixes(texts, positions, reach))
            )
            complete_matches.append(
                matches.filter("is_whole").drop("before", "is_whole")
            )
            stem_cols = {"stem": xxhash64("repeat_id"), "known": col("length")}
            positions = (
                matches.filter("NOT is_whole")
                .withColumns(stem_cols)
                .select(*positions.columns)
            )
            if positions.isEmpty():
                return reduce(DataFrame.unionByName, complete_matches)
            # Write to Parquet for accurate size statistics; every join inflates a checkpoint's estimate.
            path = new_workspace(docs.sparkSession)
            positions.write.parquet(path)
            positions = docs.sparkSession.read.schema(POSITIONS_SCHEMA).parquet(path)

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each document's n_bytes, merged ``removed`` ranges and remaining (``kept``) bytes.

        Removes all but the first occurrence of each repeat, ordered by doc_id and start. Repeats are
        detected on the original input. A removed range may split a character, so ``kept`` is binary.
        """
        texts = deduplicate_by_id(docs, "text")
        duplicates = self._scan(texts)
        span = struct("start", "length")
        spans = duplicates.groupBy("doc_id").agg(collect_list(span).alias("spans"))
        return map_texts(
            texts.join(spans, "doc_id", "left"),
            _remove_spans,
            DEDUPLICATED_TEXT_SCHEMA,
            spans.columns,
        )

    def _read_suffixes(
        self, texts: DataFrame, positions: DataFrame, reach: int
    ) -> DataFrame:
        """Read the next ``reach`` bytes or more at each position whose stem is left-maximal."""
        lookahead = greatest(
            lit(reach), col("known").cast("long") * LOOKAHEAD_GROWTH_FACTOR
        )
        is_skewed = col("n") * lookahead > 2 * self.shard_bytes
        stems = (
            positions.groupBy(*STEM_KEY)
            .agg(*_left_context_aggregates())
            .filter(_is_left_maximal(col("n"), col("low"), col("high")))
            .select(*STEM_KEY, lookahead.alias("reach"), is_skewed.alias("crowded"))
        )
        position = struct(*STEM_KEY, "start", "before", "reach", "crowded")
        doc_positions = join_aggregate(positions, stems, STEM_KEY).groupBy("doc_id")
        doc_positions = doc_positions.agg(collect_list(position).alias("places"))
        joined = texts.join(doc_positions, "doc_id")
        return checkpoint(
            map_texts(
                joined,
                _extract_suffixes,
                SUFFIXES_SCHEMA,
                doc_positions.columns,
                HASH_BLOCK_BYTES,
            )
        )

    def _match(self, suffixes: DataFrame) -> DataFrame:
        """Return occurrences of complete maximal repeats and of longer stems that need another pass."""

        def scan_shard(rows: pa.Table) -> pa.Table:
            columns = list(zip(*_scan_stems(rows), strict=True))
            return pa.table(columns, schema=schema) if columns else schema.empty_table()

        schema = ddl_to_arrow_schema(MATCHES_SCHEMA)
        unskewed = suffixes.filter("NOT crowded")
        shards = unskewed.withColumn(
            "shard", pmod("stem", lit(self._count_shards(unskewed)))
        )
        matches = shards.groupBy("shard").applyInArrow(scan_shard, MATCHES_SCHEMA)
        skewed = suffixes.filter("crowded")
        return (
            matches
            if skewed.isEmpty()
            else matches.unionByName(_split_skewed_stems(skewed))
        )

    def _scan(self, texts: DataFrame) -> DataFrame:
        """Return spans covering all but the first occurrence of each repeat."""
        segments = checkpoint(self._shared_segments(texts))
        extract = partial(_extract_slices, min_length=self.min_length)
        slices = checkpoint(
            map_texts(
                texts.join(segments, "doc_id"), extract, SLICES_SCHEMA, segments.columns
            )
        )

        def scan_shard(rows: pa.Table) -> pa.Table:
            return _Shard(rows, min_length).scan(schema)

        min_length = self.min_length
        schema = ddl_to_arrow_schema(REPEAT_SPANS_SCHEMA)
        shards = self._with_shard(slices).groupBy("shard")
        spans = checkpoint(shards.applyInArrow(scan_shard, REPEAT_SPANS_SCHEMA))
        resolved = spans.filter(col("unsettled").isNull()).drop("unsettled")
        unresolved = spans.filter(col("unsettled").isNotNull())
        return resolved.unionByName(self._across_shards(unresolved))

    def _shared_segments(self, texts: DataFrame) -> DataFrame:
        """Return each document's sorted segments that may repeat; only candidates keep their anchor."""
        extract = partial(_extract_segments, min_length=self.min_length)
        segments = map_texts(
            texts, extract, SEGMENTS_SCHEMA, block_bytes=HASH_BLOCK_BYTES
        )
        anchors = checkpoint(
            segments.groupBy("anchor")
            .agg(
                F.count("*").alias("n"),
                (F.min("context") != F.max("context")).alias("opens"),
            )
            .filter(col("n") > 1)
            .drop("n")
        )
        candidate_anchor = when(col("opens"), col("anchor")).alias("anchor")
        segment = struct("first", "windows", candidate_anchor)
        return (
            segments.join(anchors, "anchor")
            .groupBy("doc_id")
            .agg(sort_array(collect_list(segment)).alias("segments"))
        )

    def _count_shards(self, rows: DataFrame) -> int:
        total_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
        return max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(total_bytes / self.shard_bytes),
        )

    def _with_shard(self, slices: DataFrame) -> DataFrame:
        """Assign each slice a ``shard``, salting skewed anchors and flagging them as ``divided``."""
        size = F.sum(F.length("text"))
        n_shards = self._count_shards(slices)
        salt_counts = slices.groupBy("anchor").agg(
            ceil(size / self.shard_bytes).alias("parts")
        )
        skewed_anchors = broadcast_if_small(
            checkpoint(salt_counts.filter(col("parts") > 2))
        )
        salt = coalesce(pmod(xxhash64("doc_id", "start"), "parts"), lit(0))
        return slices.join(skewed_anchors, "anchor", "left").select(
            *slices.drop("anchor").columns,
            ((pmod("anchor", lit(n_shards)) + salt) % n_shards).alias("shard"),
            col("parts").isNotNull().alias("divided"),
        )

    def _across_shards(self, unresolved: DataFrame) -> DataFrame:
        """Return all but the first occurrence of each window in the unresolved spans of all shards."""
        offset = F.explode(sequence(lit(0), col("length") - self.min_length)).alias(
            "offset"
        )
        window = substring("unsettled", col("offset") + 1, self.min_length)
        windows = unresolved.select("*", offset).select(
            unhex(md5(window)).alias("repeat_id"),
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            lit(self.min_length).alias("length"),
        )
        position = struct("doc_id", "start")
        bounds = windows.groupBy("repeat_id").agg(
            F.min(position).alias("first"), F.max(position).alias("last")
        )
        repeated = join_aggregate(
            windows, bounds.filter(col("first") != col("last")), ["repeat_id"]
        )
        return repeated.filter(position != col("first")).select(
            "doc_id", "start", "length"
        )


def _left_context_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.min("before").alias("low"),
        F.max("before").alias("high"),
    ]


def _is_left_maximal(count: Column, min_byte: Column, max_byte: Column) -> Column:
    """Check that a repeat can't be extended left, given its count and min and max preceding bytes."""
    return (count > 1) & ((min_byte != max_byte) | (min_byte == DIVERSE))


def _explode_opening_windows(block: TextBlock, min_length: int) -> Columns:
    """Return one stem position for each window of the candidate segments."""
    segment_lists = block.rows["segments"]
    segments = segment_lists.flatten()
    rows = lengths_to_parent_indices(segment_lists.value_lengths().to_numpy())
    is_candidate = segments.field("anchor").is_valid().to_numpy(zero_copy_only=False)
    n_windows = segments.field("windows").to_numpy() * is_candidate
    offsets = expand_ranges(segments.field("first").to_numpy(), n_windows)
    rows = rows.repeat(n_windows)
    starts = offsets + block.bounds[rows]
    return {
        "stem": RangeHasher(block.data)
        .between(starts, starts + min_length)
        .view(np.int64),
        "known": np.full(len(starts), min_length),
        "doc_id": block.rows["doc_id"].take(rows),
        "start": offsets,
        "before": np.where(offsets > 0, block.data[starts - 1].astype(int), DIVERSE),
    }


def _extract_suffixes(block: TextBlock) -> Columns:
    """Return each position with its suffix, truncated at ``reach`` bytes or the end of the document."""
    position_lists = block.rows["places"]
    positions = position_lists.flatten()
    rows = lengths_to_parent_indices(position_lists.value_lengths().to_numpy())
    starts = positions.field("start").to_numpy() + block.bounds[rows]
    ends = np.minimum(
        starts + positions.field("reach").to_numpy(), block.bounds[rows + 1] - 1
    )
    data = block.data.tobytes()
    return {field.name: positions.field(field.name) for field in positions.type} | {
        "doc_id": block.rows["doc_id"].take(rows),
        "text": [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
    }


def _scan_stems(rows: pa.Table) -> Iterator[tuple]:
    """Yield the matches in each stem's suffix array. A match of ``reach`` bytes may be incomplete."""
    columns = [*STEM_KEY, "reach", "doc_id", "start", "before", "text"]
    suffixes = sorted(zip(*(rows[name].to_pylist() for name in columns), strict=True))
    for (_, stem_length, reach), group in groupby(suffixes, lambda suffix: suffix[:3]):
        *_, doc_ids, starts, prev_bytes, texts = zip(*group, strict=True)
        suffix_array = EnhancedSuffixArray(texts, prev_bytes)
        for repeat in suffix_array.maximal_repeats(stem_length):
            digest = hashlib.md5(texts[repeat.heads[0]][: repeat.length]).digest()
            for i in suffix_array.order[repeat.low : repeat.high]:
                yield digest, doc_ids[i], starts[i], repeat.length, prev_bytes[
                    i
                ], repeat.length < reach


def _split_skewed_stems(suffixes: DataFrame) -> DataFrame:
    """Find matches for stems too large to sort in one task, using a random *pivot* suffix per stem.

    Each offset where a suffix diverges from the pivot ends a repeat shared by all suffixes that match
    at least that far. Suffixes that diverge at the same offset with the same byte form a longer
    stem, as do those that match the pivot for all ``reach`` bytes.
    """

    def compare_to_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lcp_lengths = map(
                common_prefix_length,
                batch["text"].to_pylist(),
                batch["pivot"].to_pylist(),
            )
            yield batch.drop_columns("pivot").append_column(
                "common", pa.array(lcp_lengths, pa.int32())
            )

    def hash_prefix(length_col: str) -> Column:
        return unhex(md5(substring("text", 1, col(length_col))))

    pivot = min_by("text", xxhash64("doc_id", "start", "known")).alias("pivot")
    with_pivot = join_aggregate(
        suffixes, suffixes.groupBy(*STEM_KEY).agg(pivot), STEM_KEY
    )
    with_pivot = with_pivot.select(*suffixes.columns, "pivot")
    compared = checkpoint(
        with_pivot.mapInArrow(compare_to_pivot, f"{SUFFIXES_SCHEMA}, common int")
        .withColumn("onward", least(col("common") + 1, "reach").cast("int"))
        .withColumn("common_id", hash_prefix("common"))
        .withColumn(
            "onward_id", when(col("onward") <= F.length("text"), hash_prefix("onward"))
        )
        .drop("text")
    )
    lcp_window = Window.partitionBy(*STEM_KEY).orderBy(desc("common"))
    left_context_stats = [
        agg.over(lcp_window) for agg in (F.sum("n"), F.min("low"), F.max("high"))
    ]
    repeats = (
        compared.groupBy(*STEM_KEY, "reach", "common", "common_id")
        .agg(*_left_context_aggregates())
        .withColumn("begins", _is_left_maximal(*left_context_stats))
        .filter("begins AND known <= common AND common < reach")
        .select(
            *STEM_KEY,
            col("common_id").alias("repeat_id"),
            col("common").alias("length"),
        )
    )
    complete_matches = (
        join_aggregate(compared, repeats, STEM_KEY)
        .filter("length <= common")
        .select(
            "repeat_id",
            "doc_id",
            "start",
            "length",
            "before",
            lit(True).alias("is_whole"),
        )
    )
    extended_stems = compared.select(
        "onward_id", "doc_id", "start", "onward", "before", lit(False)
    )
    return complete_matches.union(extended_stems.dropna(subset="onward_id"))


def _extract_segments(block: TextBlock, min_length: int) -> Columns:
    """Return each segment with its ``context``, a hash from the preceding byte up to the anchor."""
    anchor_bytes = math.ceil(min_length / 3)
    hasher = RangeHasher(block.data)
    # Pack the hash into the high 32 bits and the position into the low 32, so the leftmost wins ties.
    minimizers = hasher.sliding(anchor_bytes)
    minimizers.view(np.uint32)[::2] = np.arange(len(minimizers), dtype=np.uint32)
    covered = 1
    hashes_per_window = min_length - anchor_bytes + 1
    while step := min(covered, hashes_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    starts = np.sort(np.concatenate([find_run_starts(minimizers), block.bounds[:-1]]))
    rows = block.row_at(starts)
    text_stops = block.bounds[rows + 1] - min_length
    stops = np.minimum(np.append(starts[1:], len(minimizers)), text_stops)
    is_nonempty = stops > starts
    starts = starts[is_nonempty]
    stops = stops[is_nonempty]
    rows = rows[is_nonempty]

    anchor_starts = minimizers.view(np.uint32)[2 * starts].astype(np.int64)
    doc_ids = block.rows["doc_id"].to_numpy()[rows]
    offsets = starts - block.bounds[rows]
    contexts = hasher.between(np.maximum(starts - 1, 0), anchor_starts).view(np.int64)
    return {
        "doc_id": doc_ids,
        "first": offsets,
        "windows": stops - starts,
        "anchor": hasher.between(anchor_starts, anchor_starts + anchor_bytes).view(
            np.int64
        ),
        "context": np.where(offsets > 0, contexts, doc_ids),
    }


def _extract_slices(block: TextBlock, min_length: int) -> Columns:
    """Extract the text from each candidate segment to the end of its run of shared segments.

    A slice is truncated at the next candidate segment. That segment's slice is then treated as
    left-maximal, so that repeats resume there.
    """
    segment_lists = block.rows["segments"]
    segments = segment_lists.flatten()
    rows = lengths_to_parent_indices(segment_lists.value_lengths().to_numpy())
    starts = segments.field("first").to_numpy() + block.bounds[rows]
    stops = starts + segments.field("windows").to_numpy()
    run_stops = stops[stops != np.append(starts[1:], -1)]

    is_candidate = segments.field("anchor").is_valid().to_numpy(zero_copy_only=False)
    starts, stops, rows = starts[is_candidate], stops[is_candidate], rows[is_candidate]
    run_stop = run_stops[run_stops.searchsorted(stops)]
    next_idx = starts.searchsorted(stops)
    next_start = np.append(starts, len(block.data))[next_idx]
    prev_bytes = np.where(
        starts > block.bounds[rows], block.data[starts - 1].astype(int), DIVERSE
    )
    prev_bytes[next_idx[next_start < run_stop]] = DIVERSE

    data = block.data.tobytes()
    ends = np.minimum(next_start, run_stop) + min_length - 1
    return {
        "anchor": segments.field("anchor").drop_null(),
        "doc_id": block.rows["doc_id"].take(rows),
        "start": starts - block.bounds[rows],
        "windows": stops - starts,
        "before": prev_bytes,
        "text": [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
    }


class _Shard:
    """One shard's slices, sorted by doc_id and start, and the suffix array of their windows."""

    def __init__(self, rows: pa.Table, min_length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        self.min_length = min_length
        self.texts = self.rows["text"].to_numpy()
        self.slice, self.offset, prev_bytes = self._possible_beginnings()
        positions = zip(self.texts[self.slice], self.offset.tolist(), strict=True)
        self.suffixes = [text[offset:] for text, offset in positions]
        self.array = EnhancedSuffixArray(self.suffixes, prev_bytes.tolist())

    def scan(self, schema: pa.Schema) -> pa.Table:
        """Return duplicate occurrences of maximal repeats and the unresolved spans of salted anchors.

        Each suffix is reported once, for the longest repeat in which it isn't the first occurrence.
        That repeat covers its common prefix with any earlier suffix.
        """
        slices, offsets, duplicates = self.slice.tolist(), self.offset.tolist(), []
        for repeat in self.array.maximal_repeats(self.min_length):
            first = min(repeat.heads)
            duplicates += [
                (slices[s], offsets[s], repeat.length)
                for s in repeat.heads
                if s != first
            ]

        spans = [(*occurrence, None) for occurrence in duplicates]
        spans += self._unsettled(duplicates)
        if not spans:
            return schema.empty_table()
        slice_indices, span_offsets, lengths, unresolved_texts = map(
            list, zip(*spans, strict=True)
        )
        starts = self.rows["start"].to_numpy()[slice_indices] + np.array(
            span_offsets, np.int32
        )
        doc_ids = self.rows["doc_id"].take(slice_indices)
        return pa.table([doc_ids, starts, lengths, unresolved_texts], schema=schema)

    def _possible_beginnings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slice index, offset and preceding byte of each left-maximal repeated window.

        Suffixes at other windows can't start a maximal repeat, so they don't need sorting.
        """
        hashes, prev_bytes = [], []
        for block in iter_text_blocks(self.rows.to_batches(), HASH_BLOCK_BYTES):
            n_windows = block.rows["windows"].to_numpy()
            starts = expand_ranges(block.bounds[:-1], n_windows)
            hashes.append(
                RangeHasher(block.data).between(starts, starts + self.min_length)
            )
            prev_bytes.append(block.data[starts - 1].astype(np.int16))
            prev_bytes[-1][n_windows.cumsum() - n_windows] = block.rows[
                "before"
            ].to_numpy()
        hashes, prev_bytes = np.concatenate(hashes), np.concatenate(prev_bytes)

        order = hashes.argsort()
        run_starts = find_run_starts(hashes[order])
        run_lengths = np.diff(run_starts, append=len(hashes))
        min_byte, max_byte = (
            op.reduceat(prev_bytes[order], run_starts)
            for op in (np.minimum, np.maximum)
        )
        is_left_maximal = (run_lengths > 1) & (
            (min_byte != max_byte) | (min_byte == DIVERSE)
        )
        candidates = np.sort(order[is_left_maximal.repeat(run_lengths)])
        stops = self.rows["windows"].to_numpy().cumsum()
        slice_indices = stops.searchsorted(candidates, "right")
        return (
            slice_indices,
            candidates - np.append(0, stops)[slice_indices],
            prev_bytes[candidates],
        )

    def _unsettled(self, duplicates: list[tuple[int, int, int]]) -> Iterator[tuple]:
        """Yield the spans of salted anchors' slices whose windows have no earlier copy in this shard."""
        is_salted = self.rows["divided"].to_numpy()
        duplicate_spans = {
            slice_idx: [] for slice_idx in np.flatnonzero(is_salted).tolist()
        }
        for slice_idx, offset, length in duplicates:
            if slice_idx in duplicate_spans:
                duplicate_spans[slice_idx].append(
                    (offset, offset + length - self.min_length + 1)
                )
        for slice_idx, spans in duplicate_spans.items():
            text, start = self.texts[slice_idx], 0
            for span_start, span_stop in [
                *sorted(spans),
                (len(text) - self.min_length + 1, 0),
            ]:
                if span_start > start:
                    unresolved_text = text[start : span_start + self.min_length - 1]
                    yield slice_idx, start, len(unresolved_text), unresolved_text
                start = max(start, span_stop)


def _remove_spans(block: TextBlock) -> Columns:
    """Merge each text's overlapping or adjacent spans and concatenate the bytes outside them."""
    span_lists = block.rows["spans"]
    spans = span_lists.flatten()
    rows = lengths_to_parent_indices(span_lists.value_lengths().fill_null(0).to_numpy())
    starts = spans.field("start").to_numpy() + block.bounds[rows]
    starts, ends = np.sort(starts), np.sort(starts + spans.field("length").to_numpy())
    is_new_range = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]

    removed = [[] for _ in range(len(block))]
    rows = block.row_at(starts)
    doc_starts = block.bounds[rows]
    for row, start, end in np.c_[rows, starts - doc_starts, ends - doc_starts].tolist():
        removed[row].append((start, end))
    deduplicated = []
    for row, ranges in enumerate(removed):
        text, bounds = block.text(row), [
            0,
            *[bound for span in ranges for bound in span],
            None,
        ]
        deduplicated.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return {
        "n_bytes": np.diff(block.bounds) - 1,
        "removed": removed,
        "kept": deduplicated,
    }
