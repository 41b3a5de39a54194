"""Signature trees over token sets, and a set similarity join using dual-tree traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from rentmart.llm.texts import lengths_to_parent_indices

FANOUT = 4
MAX_BITS = 1 << 15
WORDS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a tree. The children of node ``i`` start at index ``FANOUT * i``.

    Each node stores a bitmap, a set size range and two maxima over the sets in its subtree:
    ``shared`` (tokens that also occur in other sets) and ``folded`` (tokens lost to bit collisions).
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    folded: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def take(self, indices: np.ndarray) -> TreeLevel:
        return TreeLevel(*[values[indices] for values in vars(self).values()])

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.shared, group_starts),
            np.maximum.reduceat(self.folded, group_starts),
        )


def join_sets(
    sets: Sequence[np.ndarray],
    right_mask: np.ndarray | None,
    similarity: Fraction,
    max_bits: int = MAX_BITS,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (a, b, overlap) for all set pairs that meet a Jaccard similarity threshold.

    ``right_mask`` splits the sets into a left and a right tree; pass None for a self-join.
    The trees are traversed together, and a node pair is pruned when the upper bound on its
    overlap is too low for even its smallest sets to match.
    """
    leaves, order = _build_leaves(sets, max_bits)
    sides = (
        [order]
        if right_mask is None
        else [order[~right_mask[order]], order[right_mask[order]]]
    )
    trees = [[leaves.take(side)] for side in sides]
    while any(len(tree[-1]) > 1 for tree in trees):
        trees = [[*tree, tree[-1].parents()] for tree in trees]

    batch_size = max(1, WORDS_PER_STEP // leaves.bitmaps.shape[1])
    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    stack = [(len(trees[0]) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        left, right = trees[0][height], trees[-1][height]
        is_valid = (pairs[0] < len(left)) & (pairs[1] < len(right))
        if right_mask is None:
            is_valid &= pairs[0] < pairs[1] + (height > 0)
        pairs, overlap = _prune(left, right, pairs[:, is_valid], similarity)
        if height:
            children = (FANOUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
            batch_starts = range(0, children.shape[1], batch_size)
            stack += [
                (height - 1, children[:, start : start + batch_size])
                for start in batch_starts
            ]
        elif len(overlap):
            a, b = sides[0][pairs[0]], sides[-1][pairs[1]]
            if 64 * leaves.bitmaps.shape[1] >= max_bits:
                overlap = np.array(
                    [
                        _intersection_size(sets[i], sets[j])
                        for i, j in zip(a, b, strict=True)
                    ]
                )
            is_match = _meets_similarity_threshold(
                overlap, leaves.smallest[a] + leaves.smallest[b], similarity
            )
            yield a[is_match], b[is_match], overlap[is_match]


def _build_leaves(
    sets: Sequence[np.ndarray], max_bits: int
) -> tuple[TreeLevel, np.ndarray]:
    """Return one leaf per set and a sort order that clusters similar sets.

    Tokens that occur in only one set cannot contribute to an overlap and get no bit. If the rest
    fit in ``max_bits``, each gets its own bit and intersecting two leaves gives the exact overlap.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts[token_ids] > 1
    rows = lengths_to_parent_indices(sizes)[is_shared]
    ranks = (np.cumsum(token_counts > 1) - 1)[token_ids[is_shared]]
    width = min(ranks.max(initial=0) // 64 + 1, max_bits // 64)

    bitmaps = np.zeros((len(sets), width), np.uint64)
    bits = np.uint64(1) << (ranks % 64).astype(np.uint64)
    np.bitwise_or.at(bitmaps.ravel(), rows * width + ranks // 64 % width, bits)
    shared_counts = np.bincount(rows, minlength=len(sets))
    collision_counts = shared_counts - np.bitwise_count(bitmaps).sum(
        axis=1, dtype=np.int64
    )

    min_ranks = np.full(len(sets), len(token_counts))
    np.minimum.at(min_ranks, rows, ranks)
    return TreeLevel(
        bitmaps, sizes, sizes, shared_counts, collision_counts
    ), np.lexsort([shared_counts, min_ranks])


def _prune(
    left: TreeLevel, right: TreeLevel, pairs: np.ndarray, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain a match, with an upper bound on each overlap."""
    a, b = pairs
    overlap = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap += np.minimum(left.folded[a], right.folded[b])
    overlap = np.minimum(overlap, np.minimum(left.shared[a], right.shared[b]))
    smaller_size = np.minimum(left.largest[a], right.largest[b])
    larger_size = np.maximum(left.smallest[a], right.smallest[b])
    is_candidate = _meets_similarity_threshold(
        overlap, left.smallest[a] + right.smallest[b], similarity
    )
    is_candidate &= (
        smaller_size * similarity.denominator >= larger_size * similarity.numerator
    )
    return pairs[:, is_candidate], overlap[is_candidate]


def _meets_similarity_threshold(
    overlap: np.ndarray, total_size: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return (
        overlap * similarity.denominator
        >= (total_size - overlap) * similarity.numerator
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))
