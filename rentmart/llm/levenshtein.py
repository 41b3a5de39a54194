"""Batched fuzzy matching against a lexicon, using Levenshtein automata intersected with a trie."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rentmart.llm.texts import expand_ranges

NO_TERM = -1
MIN_LENGTH_ONE_EDIT = 5
MIN_LENGTH_TWO_EDITS = 9
MAX_EDITS = 2
UNMATCHED = (MAX_EDITS + 1) << 32
# Automaton state holds edit distances for word prefix lengths within MAX_EDITS of the trie depth.
BAND_OFFSETS = np.arange(-MAX_EDITS, MAX_EDITS + 1)[:, None]
# Words are processed in batches so that at most this many automata are active per trie level.
AUTOMATA_BATCH_SIZE = 1 << 21


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for ``term``, based on its length.

    Short terms must match exactly because they are too similar to ordinary words.
    """
    return (len(term) >= MIN_LENGTH_ONE_EDIT) + (len(term) >= MIN_LENGTH_TWO_EDITS)


class LexiconTrie:
    """Array-backed trie of distinct, non-empty terms, with nodes in breadth-first order."""

    def __init__(self, terms: Sequence[str]):
        terms_by_prefix: dict[str, list[str]] = {}
        for term in terms:
            for end in range(1, len(term) + 1):
                terms_by_prefix.setdefault(term[:end], []).append(term)
        prefixes = sorted(terms_by_prefix, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        term_ids = {term: term_id for term_id, term in enumerate(terms)}

        def map_prefixes(func) -> np.ndarray:
            return np.array([func(prefix) for prefix in prefixes], np.int64)

        parents = map_prefixes(lambda prefix: node_ids.get(prefix[:-1], -1))
        self._children = np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._letter = map_prefixes(lambda prefix: ord(prefix[-1]))
        self._term = map_prefixes(lambda prefix: term_ids.get(prefix, NO_TERM))
        self._own_edits = map_prefixes(allowed_edits)
        self._most_edits = map_prefixes(
            lambda prefix: max(map(allowed_edits, terms_by_prefix[prefix]))
        )
        self._shortest = map_prefixes(
            lambda p: min(len(t) - allowed_edits(t) for t in terms_by_prefix[p])
        )
        self._longest = map_prefixes(
            lambda p: max(len(t) + allowed_edits(t) for t in terms_by_prefix[p])
        )
        max_level_width = np.bincount(map_prefixes(len)).max(initial=1)
        self._words_at_once = max(1, AUTOMATA_BATCH_SIZE // max_level_width)

    def nearest(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index (or NO_TERM) and edit distance for each non-empty word.

        A word matches a term if it is within the term's allowed edits, at any position. Ties go to
        the first term. Words traverse the trie in batches, one level at a time, and a branch is
        pruned for a word as soon as its automaton can no longer accept there.
        """
        best_matches = np.empty(len(offsets) - 1, np.int64)
        batch_size = self._words_at_once
        for start in range(0, len(best_matches), batch_size):
            best_matches[start : start + batch_size] = self._descend(
                code_points, offsets[start : start + batch_size + 1]
            )
        return (
            np.where(best_matches < UNMATCHED, best_matches & 0xFFFFFFFF, NO_TERM),
            best_matches >> 32,
        )

    def _descend(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's best match, packed as ``distance << 32 | term_id``."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        word_ids, node_ids = np.indices((len(starts), self._children[0])).reshape(2, -1)
        state = np.tile(
            np.where(BAND_OFFSETS < 0, MAX_EDITS + 1, BAND_OFFSETS).astype(np.int8),
            len(word_ids),
        )

        best_matches = np.full(len(starts), UNMATCHED)
        depth = 0
        while len(word_ids):
            length_ok = (self._shortest[node_ids] <= lengths[word_ids]) & (
                lengths[word_ids] <= self._longest[node_ids]
            )
            word_ids = word_ids[length_ok]
            node_ids = node_ids[length_ok]
            state = state[:, length_ok]
            band_chars = code_points.take(
                starts[word_ids] + depth + BAND_OFFSETS, mode="clip"
            )
            state = _advance_automata(state, band_chars != self._letter[node_ids])
            depth += 1

            length_diff = lengths[word_ids] - depth
            candidates = np.flatnonzero(
                (self._term[node_ids] != NO_TERM) & (abs(length_diff) <= MAX_EDITS)
            )
            distance = state[length_diff[candidates] + MAX_EDITS, candidates].astype(
                np.int64
            )
            is_match = distance <= self._own_edits[node_ids[candidates]]
            np.minimum.at(
                best_matches,
                word_ids[candidates][is_match],
                (distance << 32 | self._term[node_ids[candidates]])[is_match],
            )

            active = np.flatnonzero(state.min(axis=0) <= self._most_edits[node_ids])
            first_child = self._children[node_ids[active]]
            fanout = self._children[node_ids[active] + 1] - first_child
            parents = active.repeat(fanout)
            word_ids = word_ids[parents]
            node_ids = expand_ranges(first_child, fanout)
            state = state[:, parents]
        return best_matches


def _advance_automata(state: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance each automaton by one character, given its ``mismatches`` with the word's band."""
    next_state = state + mismatches
    np.minimum(next_state[:-1], state[1:] + 1, out=next_state[:-1])
    for i in range(1, len(BAND_OFFSETS)):
        np.minimum(next_state[i], next_state[i - 1] + 1, out=next_state[i])
    return np.minimum(next_state, MAX_EDITS + 1)
