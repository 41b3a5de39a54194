"""Exact Jaccard similarity join of documents on word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. A bitmap over unrelated documents quickly saturates and prunes nothing, so one tree is built per
   *neighbourhood* rather than for the whole corpus. When two similar sets are hash-partitioned into
   more parts than they can differ in, some parts are identical (Arasu et al., 2006). These parts
   act as blocking keys, and a neighbourhood is a connected component of documents that share them.
   No link crosses neighbourhoods, and most documents belong to none.
3. Each neighbourhood is split by set size into subtrees that fit in a task. Spark pairs subtrees
   whose size ranges allow a link, and tasks continue the dual-tree traversal down to the leaves.
4. Pages that share a template cause skew: an oversized neighbourhood with few links. Before its
   subtrees are paired, it is split into smaller neighbourhoods connected by rare shingles.

Shingles are identified by 64-bit hashes. Only a neighbourhood's own texts are sent to its tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from rentmart.llm.corpus import deduplicate_by_id
from rentmart.llm.signature_tree import join_sets
from rentmart.llm.texts import (
    Columns,
    RangeHasher,
    TextBlock,
    lengths_to_offsets,
    map_texts,
    lengths_to_parent_indices,
    expand_ranges,
    find_run_starts,
    mix64,
    iter_text_blocks,
    text_bytes,
)
from rentmart.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from rentmart.operators.joins import broadcast_if_small, join_aggregate
from rentmart.operators.ranking import with_running_total
from rentmart.sources.workspace import checkpoint

SUBTREE_SHINGLES = 1 << 20
# Small sets are given at least this weight, which bounds the number of leaves per subtree.
MIN_LEAF_WEIGHT = 512
# Pairing more subtrees than this would shuffle more bytes than counting their shingles does.
CROWD_SUBTREES = 12
# The low bits of a blocking key store log2 of the number of parts its set was split into.
CUT_BITS = 5

LINKS_SCHEMA = "a bigint, b bigint, jaccard double"
PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, parts array<bigint>"
)
SHINGLE_SETS_SCHEMA = "doc_id bigint, shingles array<bigint>"
SUBTREE_PAIR_KEY = ("neighbourhood", "left", "right")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z
    lower-cased. A text with fewer words is one shingle. A null or empty text has no shingles and
    matches nothing, not even its duplicates. Null and duplicate ids are handled by
    ``deduplicate_by_id``, and other columns are ignored.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    subtree_shingles: int = SUBTREE_SHINGLES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be in (0, 1]"
            )

    @property
    def _sets(self) -> _ShingleSets:
        return _ShingleSets(
            self.shingle_words, Fraction(self.similarity).limit_denominator(10_000)
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's n_shingles and ``component_id``, the smallest id in its component.

        Tasks return spanning links, never all pairs. The first pass compares each subtree only with
        itself and the next, which is enough to connect a large cluster of near-duplicates. The
        second pass compares documents outside a neighbourhood's largest component with all
        subtrees, skipping comparisons within that component.
        """
        texts, members, leaves = self._plant(docs)
        subtrees = self._subtrees(leaves)
        links = self._spanning_links(texts, subtrees, _pair_adjacent_subtrees(subtrees))
        large_neighbourhoods = _find_large_neighbourhoods(subtrees, 2)
        if not large_neighbourhoods.isEmpty():
            second_pass_leaves = join_aggregate(
                leaves, large_neighbourhoods, ["neighbourhood"]
            )
            grouped = checkpoint(with_component(second_pass_leaves, "doc_id", links))
            subtrees = self._uncrowded_subtrees(
                texts, grouped, _mark_largest_components_settled
            )
            pairs = self._possible_pairs(subtrees)
            links = links.union(self._spanning_links(texts, subtrees, pairs))

        components = connected_components(links).toDF("representative", "component")
        min_ids = components.groupBy("component").agg(
            F.min("representative").alias("smallest")
        )
        labelled = join_aggregate(components, min_ids, ["component"])
        return members.join(labelled, "representative", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("smallest", "representative").alias("component_id"),
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links (a, b, jaccard) between representatives, and (doc_id, representative).

        A cluster of distinct near-duplicates produces a link for every pair, so ``components`` is
        far cheaper when only cluster membership is needed.
        """
        texts, members, leaves = self._plant(docs)
        subtrees = self._uncrowded_subtrees(texts, leaves, settle=lambda df: df)
        shingle_sets = self._sets
        pair_groups = _meetings(texts, subtrees, self._possible_pairs(subtrees))
        pairs = pair_groups.applyInArrow(
            lambda rows: shingle_sets.links(rows), LINKS_SCHEMA
        )
        return pairs, members.select("doc_id", "representative")

    def _plant(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the texts, the document-to-representative mapping and the leaves of all trees."""
        texts = deduplicate_by_id(docs, "text")
        profiles = checkpoint(map_texts(texts, self._sets.profile, PROFILES_SCHEMA))
        members = checkpoint(_merge_equal_sets(profiles.drop("parts")))

        is_duplicate = col("doc_id") != col("representative")
        duplicate_ids = broadcast_if_small(
            members.filter(is_duplicate).select("doc_id")
        )
        unique_profiles = profiles.join(duplicate_ids, "doc_id", "left_anti")
        neighbourhoods = _assign_neighbourhoods(
            unique_profiles.select("doc_id", explode("parts").alias("part"))
        )
        leaves = checkpoint(
            neighbourhoods.join(members.drop("representative"), "doc_id")
        )
        return texts, members, leaves.withColumn("settled", lit(False))

    def _subtrees(self, leaves: DataFrame) -> DataFrame:
        """Assign each leaf a ``subtree`` id by set size: from 0 up, or from -1 down if settled."""
        weighted = leaves.select(
            "*",
            greatest("n_shingles", lit(MIN_LEAF_WEIGHT)).alias("weight"),
            struct("n_shingles", F.hash("doc_id").alias("spread"), "doc_id").alias(
                "place"
            ),
        )
        bucket = col("n_shingles") * 1024 + shiftright("place.spread", 22)
        partition_cols = ["neighbourhood", "settled"]
        running_totals = with_running_total(
            weighted, partition_cols, "place", "weight", bucket
        )
        subtree_index = floor(col("total_before") / self.subtree_shingles)
        subtree = (
            when(col("settled"), -1 - subtree_index)
            .otherwise(subtree_index)
            .alias("subtree")
        )
        return checkpoint(
            running_totals.select("doc_id", "n_shingles", "neighbourhood", subtree)
        )

    def _uncrowded_subtrees(
        self,
        texts: DataFrame,
        leaves: DataFrame,
        settle: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Assign subtrees after splitting oversized neighbourhoods.

        ``settle`` marks the leaves that don't need to be compared with each other.
        """
        subtrees = self._subtrees(settle(leaves))
        oversized = _find_large_neighbourhoods(subtrees, CROWD_SUBTREES)
        if oversized.isEmpty():
            return subtrees
        leaves_to_split = checkpoint(
            join_aggregate(leaves, oversized, ["neighbourhood"])
        )
        assignments = broadcast_if_small(
            leaves_to_split.select("doc_id", "neighbourhood")
        )
        sets = map_texts(
            texts.join(assignments, "doc_id"),
            self._sets.listed,
            SHINGLE_SETS_SCHEMA,
            assignments.columns,
        )
        reassigned_leaves = leaves_to_split.drop("neighbourhood").join(
            _split_by_rare_shingles(sets, self._sets.threshold), "doc_id"
        )
        unchanged_leaves = join_aggregate(
            leaves, oversized, ["neighbourhood"], "left_anti"
        )
        return self._subtrees(
            settle(checkpoint(unchanged_leaves.unionByName(reassigned_leaves)))
        )

    def _possible_pairs(self, subtrees: DataFrame) -> DataFrame:
        """Return the subtree pairs whose size ranges allow a link, unless both are settled."""
        size_ranges = subtrees.groupBy("neighbourhood", "subtree").agg(
            F.min("n_shingles"), F.max("n_shingles")
        )
        left, right = (
            size_ranges.toDF(
                "neighbourhood", side, f"{side}_smallest", f"{side}_largest"
            )
            for side in ("left", "right")
        )
        scaled_max_size = (
            least("left_largest", "right_largest") * self._sets.threshold.denominator
        )
        scaled_min_size = (
            greatest("left_smallest", "right_smallest") * self._sets.threshold.numerator
        )
        pairs = left.join(right.filter(col("right") >= 0), "neighbourhood")
        return pairs.filter(
            (col("left") <= col("right")) & (scaled_max_size >= scaled_min_size)
        ).select(*SUBTREE_PAIR_KEY)

    def _spanning_links(
        self, texts: DataFrame, subtrees: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        shingle_sets = self._sets
        pair_groups = _meetings(texts, subtrees, pairs)
        return checkpoint(
            pair_groups.applyInArrow(
                lambda rows: shingle_sets.span(rows), "a bigint, b bigint"
            )
        )


@dataclass(frozen=True)
class _ShingleSets:
    """Executor-side shingling and set comparison for the join."""

    shingle_words: int
    threshold: Fraction

    def of_texts(self, block: TextBlock) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = block.words()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = (words.counts - widths + 1) * (widths > 0)
        starts = expand_ranges(words.bounds[:-1], counts)
        hasher = RangeHasher(block.word_hashes(words, lower=True))
        shingles = hasher.between(
            starts, starts + widths[lengths_to_parent_indices(counts)]
        )
        sorted_shingles = map(
            np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1])
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]

    def profile(self, block: TextBlock) -> Columns:
        sets = self.of_texts(block)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                xxhash.xxh128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "parts": [
                _compute_blocking_keys(shingles, self.threshold) for shingles in sets
            ],
        }

    def listed(self, block: TextBlock) -> Columns:
        """Return each text's shingles, salted so that different neighbourhoods share none."""
        salts = block.rows["neighbourhood"].to_numpy()
        sets_with_salts = zip(self.of_texts(block), salts, strict=True)
        return {
            "shingles": [
                shingles.view(np.int64) + salt for shingles, salt in sets_with_salts
            ]
        }

    def traverse(self, rows: pa.Table) -> tuple[list[np.ndarray], Iterator[tuple]]:
        blocks = iter_text_blocks(rows.to_batches())
        sets = [shingles for block in blocks for shingles in self.of_texts(block)]
        on_right = rows["on_right"].to_numpy()
        return sets, join_sets(
            sets, on_right if on_right.any() else None, self.threshold
        )

    def span(self, rows: pa.Table) -> pa.Table:
        """Return a link from each leaf to its component's leader within one subtree pair."""
        ids = rows["doc_id"].to_numpy()
        leader = np.arange(len(rows))
        for a, b, _ in self.traverse(rows)[1]:
            leader = _union_components(leader, np.stack([a, b]))
            if not leader.any():
                break
        return pa.table({"a": ids, "b": ids[leader]}).filter(ids != ids[leader])

    def links(self, rows: pa.Table) -> pa.Table:
        sets, batches = self.traverse(rows)
        ids = rows["doc_id"].to_numpy()
        sizes = np.array([len(shingles) for shingles in sets])
        a, b, overlap = np.concatenate([np.empty((3, 0), np.int64), *batches], axis=1)
        min_ids, max_ids = np.sort([ids[a], ids[b]], axis=0)
        return pa.table(
            {
                "a": min_ids,
                "b": max_ids,
                "jaccard": overlap / (sizes[a] + sizes[b] - overlap),
            }
        )


def _merge_equal_sets(profiles: DataFrame) -> DataFrame:
    """Return each document's n_shingles and ``representative``, the smallest id with its set."""
    groups = profiles.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicate_groups = groups.filter(col("copies") > 1)
    return join_aggregate(profiles, duplicate_groups, ["fingerprint"], "left").select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
    )


def _find_large_neighbourhoods(subtrees: DataFrame, max_subtrees: int) -> DataFrame:
    """Return the neighbourhoods with more than ``max_subtrees`` unsettled subtrees."""
    return (
        subtrees.filter(col("subtree") >= max_subtrees)
        .select("neighbourhood")
        .distinct()
    )


def _pair_adjacent_subtrees(subtrees: DataFrame) -> DataFrame:
    """Pair each subtree with itself and with the previous subtree."""
    right = col("subtree")
    left = explode(sequence(greatest(right - 1, lit(0)), right)).alias("left")
    return subtrees.select("neighbourhood", left, right.alias("right")).distinct()


def _mark_largest_components_settled(grouped: DataFrame) -> DataFrame:
    """Mark the leaves of each neighbourhood's largest ``component`` as ``settled``."""
    sizes = grouped.groupBy("neighbourhood", "component").count()
    largest = max_by("component", struct("count", "component")).alias("largest")
    with_largest = join_aggregate(
        grouped, sizes.groupBy("neighbourhood").agg(largest), ["neighbourhood"]
    )
    return with_largest.withColumn("settled", col("component") == col("largest"))


def _meetings(texts: DataFrame, subtrees: DataFrame, pairs: DataFrame) -> GroupedData:
    """Group texts by subtree pair, so that each group holds the texts of both subtrees."""
    subtree = explode(array_distinct(array("left", "right")))
    on_right = (col("subtree") != col("left")).alias("on_right")
    pair_members = subtrees.join(
        pairs.withColumn("subtree", subtree), ["neighbourhood", "subtree"]
    )
    assignments = broadcast_if_small(
        checkpoint(pair_members.select("doc_id", *SUBTREE_PAIR_KEY, on_right))
    )
    return (
        texts.join(assignments, "doc_id")
        .select(*assignments.columns, text_bytes())
        .groupBy(*SUBTREE_PAIR_KEY)
    )


def _compute_blocking_keys(shingles: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Hash-partition a set and return a blocking key for each of its largest parts.

    Any similar set shares more of these keys than ``_count_spare_parts`` allows to be dropped.
    A pair is matched at the part count of its smaller set, so a set is partitioned for every size
    that a smaller match could have. Selecting parts in an order that is consistent across sets
    makes this a prefix filter, and skips the nearly empty parts that unrelated sets share.
    """

    def get_max_differences(size: int) -> int:
        return (
            size
            * (similarity.denominator - similarity.numerator)
            // similarity.numerator
        )

    def get_partition_bits(size: int) -> int:
        return (4 * (get_max_differences(size) + 1) // 3).bit_length()

    max_differences = get_max_differences(len(shingles))
    if not max_differences:
        return np.empty(0, np.int64)
    min_match_size = -(-len(shingles) * similarity.numerator // similarity.denominator)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
    keys = []
    for partition_bits in range(
        get_partition_bits(min_match_size), get_partition_bits(len(shingles)) + 1
    ):
        n_parts = 1 << partition_bits
        part_ids = np.arange(n_parts + 1, dtype=np.uint64)
        offsets = (shingles >> (64 - partition_bits)).searchsorted(part_ids)
        n_keys = min(max_differences + 1, 3 * n_parts // 4) + _count_spare_parts(
            n_parts
        )
        largest_parts = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[:n_keys]
        checksums = (
            prefix_sums[offsets[largest_parts + 1]]
            - prefix_sums[offsets[largest_parts]]
            + part_ids[largest_parts]
        )
        keys.append(mix64(checksums) << CUT_BITS | partition_bits)
    return np.concatenate(keys).view(np.int64)


def _count_spare_parts(n_parts: int) -> int:
    return (n_parts + 8) // 16


def _assign_neighbourhoods(parts: DataFrame) -> DataFrame:
    """Return (doc_id, neighbourhood) for documents that share enough blocking keys to have a link.

    Each document drops its most frequent keys, one per spare part. This loses no matching pairs
    and prevents boilerplate from chaining unrelated documents together.
    """
    shared_counts = parts.groupBy("part").count().filter(col("count") > 1)
    shared_parts = parts.join(checkpoint(shared_counts), "part")

    partition_bits = col("part").bitwiseAND((1 << CUT_BITS) - 1)
    n_spare = lit([_count_spare_parts(1 << bits) for bits in range(1 << CUT_BITS)])[
        partition_bits
    ]
    frequency_window = Window.partitionBy("doc_id", partition_bits).orderBy(
        desc("count"), "part"
    )
    ranked = shared_parts.withColumn("rank", row_number().over(frequency_window))
    selective_parts = checkpoint(
        ranked.filter(col("rank") > n_spare).select("doc_id", "part")
    )
    edges = build_star_edges(selective_parts, ["part"], "doc_id").distinct()
    return connected_components(edges).toDF("doc_id", "neighbourhood")


def _split_by_rare_shingles(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return (doc_id, neighbourhood) for documents that share a rare enough shingle to have a link.

    With each set ranked by descending shingle frequency, the last shingle that two sets share has
    a rank of at least their overlap in both. For a link at similarity t, that overlap is at least
    t of either set and 2t / (1 + t) of the smaller (Xiao et al., 2008). Template shingles rank
    first, so they only connect pages that contain little else.
    """
    shingles = checkpoint(sets).select(
        "doc_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared_counts = checkpoint(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    rank = row_number().over(frequency_window)
    ranked = shingles.join(shared_counts, "shingle").withColumn("rank", rank)

    def has_min_rank(fraction: Fraction) -> Column:
        rank_col, size_col = (col(name).cast("long") for name in ("rank", "size"))
        return rank_col * fraction.denominator >= size_col * fraction.numerator

    meets_smaller_set_bound = has_min_rank(2 * similarity / (1 + similarity)).alias(
        "suits_smaller"
    )
    rare_shingles = ranked.filter(has_min_rank(similarity)).select(
        "doc_id", "shingle", meets_smaller_set_bound
    )
    rare_shingles = checkpoint(rare_shingles)
    hubs = (
        rare_shingles.filter("suits_smaller")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("hub"))
    )
    edges = (
        join_aggregate(rare_shingles, hubs, ["shingle"])
        .select("doc_id", "hub")
        .distinct()
    )
    return connected_components(edges).toDF("doc_id", "neighbourhood")


def _union_components(leader: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components joined by ``edges``, using union-find with full path compression."""
    while (edges := leader[edges[:, leader[edges[0]] != leader[edges[1]]]]).size:
        np.minimum.at(leader, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
    return leader
