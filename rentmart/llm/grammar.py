"""Re-Pair compression (Larsson and Moffat, 1999) of ids into pair rules and a shorter sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rentmart.llm.texts import (
    HASH_BASE,
    lengths_to_offsets,
    lengths_to_parent_indices,
    mix64,
)

# Storing a rule costs as much as four symbols, so it needs at least five uses to save space.
MIN_PAIR_FREQUENCY = 5


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ids and the rules needed to decode it.

    Symbols below ``terminals`` are ids; symbol ``terminals + i`` expands to ``rules[i]``.
    ``lengths[i]`` is the number of ids that rule ``i`` expands to.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int32), self.lengths.astype(np.int32)]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        first = np.searchsorted(offsets, start, side="right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - start
        ids = np.empty(stop - start, "<u4")
        while len(ids) and len(symbols):
            # Write each symbol at its start position; a nonterminal's left child overwrites it.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            symbols = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).ravel()
            positions = positions[nonterminal_idx].repeat(2)
            positions[1::2] += symbol_lengths.take(symbols[::2])
            if len(nonterminal_idx):
                in_range = slice(
                    int(positions[1] <= 0),
                    len(positions) - int(positions[-1] >= len(ids)),
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
        return ids


def compress(
    ids: np.ndarray, n_terminals: int, max_rules: int | None = None
) -> Grammar:
    """Compress ``ids`` by repeatedly replacing frequent pairs with new symbols.

    Stops when no pair occurs ``MIN_PAIR_FREQUENCY`` times or ``max_rules``, if given, is reached.
    Each pass replaces many pairs at once, using up to half of the remaining rule budget. When two
    pairs overlap, the more frequent one takes precedence, as if it had been replaced first. Symbols
    are stored in two bytes for as long as they fit.
    """
    max_rules = len(ids) if max_rules is None else max_rules
    sequence = ids.astype(_symbol_dtype(n_terminals))
    rules = np.empty((0, 2), sequence.dtype)
    symbol_lengths = np.ones(n_terminals, "<u4")
    # A frequent pair can never form at the position of a rare one, so those positions are pruned.
    positions = np.arange(len(sequence) - 1)
    while len(rules) < max_rules and len(positions) >= MIN_PAIR_FREQUENCY:
        # View each pair of adjacent symbols as a single integer of twice the width.
        itemsize = sequence.itemsize
        pairs = np.ndarray(
            len(sequence) - 1, f"<u{2 * itemsize}", sequence, strides=itemsize
        )[positions]
        overlapping = _find_self_overlaps(pairs, positions)
        frequent_pairs = _find_frequent_pairs(np.delete(pairs, overlapping))
        ranks, candidates = _lookup_pair_ranks(pairs, frequent_pairs)
        rank_limit = min(len(frequent_pairs), (max_rules - len(rules) + 1) // 2)
        ranks[overlapping] = rank_limit
        positions = positions[candidates]
        ranks = ranks[candidates]
        selected = _select_non_overlapping_pairs(positions, ranks, rank_limit)
        saves_space = (
            np.bincount(ranks[selected], minlength=len(frequent_pairs))
            >= MIN_PAIR_FREQUENCY
        )
        selected = selected[saves_space[ranks[selected]]]

        new_rules = frequent_pairs[saves_space].view(sequence.dtype).reshape(-1, 2)
        sequence = sequence.astype(
            _symbol_dtype(len(symbol_lengths) + len(new_rules)), copy=False
        )
        sequence[positions[selected]] = (
            len(symbol_lengths) + np.cumsum(saves_space) - 1
        )[ranks[selected]]
        sequence = np.delete(sequence, positions[selected] + 1)
        positions = np.delete(positions, selected) - lengths_to_parent_indices(
            np.diff(np.r_[-1, selected, len(positions)]) - 1
        )
        rules = np.concatenate([rules, new_rules], dtype=sequence.dtype)
        symbol_lengths = np.concatenate(
            [
                symbol_lengths,
                symbol_lengths[new_rules].sum(axis=1, dtype=symbol_lengths.dtype),
            ]
        )
    return Grammar(n_terminals, rules, symbol_lengths[n_terminals:], sequence)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols < 1 << 16 else "<u4"


def _find_self_overlaps(pairs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the indices of self-overlapping pairs: every second pair in a run of one symbol."""
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    repeats = repeats[positions[repeats] == positions[repeats - 1] + 1]
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 0]


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_FREQUENCY`` times, most frequent first.

    Ties are broken by hash so that each pass compresses a long repeat along its whole length.
    """
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[MIN_PAIR_FREQUENCY - 1 :]
    frequent_pairs, counts = np.unique(
        shifted[shifted == sorted_pairs[: len(shifted)]], return_counts=True
    )
    return frequent_pairs[
        np.lexsort([mix64(frequent_pairs.astype(np.uint64)).astype(np.uint16), -counts])
    ]


def _lookup_pair_ranks(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's rank in ``frequent_pairs`` and the indices of possibly frequent pairs.

    Pairs that aren't found get rank ``len(frequent_pairs)``. Lookups use a sparse hash table, and
    a pair displaced by a hash collision is deferred to a later pass.
    """
    table_bits = len(frequent_pairs).bit_length() + 4
    pair_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(HASH_BASE >> (64 - pair_bits))

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return ((values * multiplier) >> (pair_bits - table_bits)).astype(np.intp)

    missing_rank = len(frequent_pairs)
    table = np.full(1 << table_bits, missing_rank, np.int32)
    np.minimum.at(
        table, hash_to_slots(frequent_pairs), np.arange(missing_rank, dtype=np.int32)
    )
    ranks = table.take(hash_to_slots(pairs))
    candidates = np.flatnonzero(ranks < missing_rank)
    is_mismatch = (
        np.append(frequent_pairs, frequent_pairs.dtype.type(0)).take(ranks) != pairs
    )
    return (
        np.maximum(ranks, is_mismatch * np.int32(missing_rank), out=ranks),
        candidates,
    )


def _select_non_overlapping_pairs(
    positions: np.ndarray, ranks: np.ndarray, rank_limit: int
) -> np.ndarray:
    """Return the indices of pairs whose rank is below ``rank_limit`` and any overlapping pair's."""
    is_disjoint = np.diff(positions) > 1
    is_selected = ranks < rank_limit
    is_selected[1:] &= is_disjoint | (ranks[1:] < ranks[:-1])
    is_selected[:-1] &= is_disjoint | (ranks[:-1] < ranks[1:])
    return np.flatnonzero(is_selected)
