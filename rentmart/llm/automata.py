"""Compile regular expressions into minimal byte-level DFAs backed by transition tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so matches cannot span documents.
SEPARATOR = b"\xff"
ANY_BYTE = frozenset(range(SEPARATOR[0]))
MAX_STATES = 50_000
LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit ``i`` of ``accepts[state]`` is set if pattern ``i`` matched."""

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into vectorised lanes that run speculatively from the start state. Each
        lane is then rerun from the previous lane's final state until the two runs converge, which
        usually takes only a few bytes.
        """
        n_lanes = -(-len(data) // LANE_BYTES)
        classes = np.zeros(n_lanes * LANE_BYTES, np.uint8)
        classes[: len(data)] = self.byte_class[data]
        steps = np.ascontiguousarray(classes.reshape(n_lanes, LANE_BYTES).T)
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states = np.empty(steps.shape, np.int32)
        state = np.zeros(n_lanes, np.int32)
        for step, symbols in enumerate(steps):
            state = states[step] = table.take(state * n_classes + symbols)

        lanes = np.arange(n_lanes)
        while len(lanes := lanes[lanes + 1 < n_lanes] + 1):
            state = states[-1, lanes - 1]
            for step, symbols in enumerate(steps):
                state = table.take(state * n_classes + symbols[lanes])
                changed = state != states[step, lanes]
                lanes, state = lanes[changed], state[changed]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]

    def longest_match(self, data: np.ndarray, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        dead_state = self.transitions.item(0, self.byte_class.item(SEPARATOR[0]))
        state, end = 0, start
        for position in range(start, len(data)):
            state = self.transitions.item(
                state, self.byte_class.item(data.item(position))
            )
            if state == dead_state:
                break
            if self.accepts.item(state):
                end = position + 1
        return end


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that matches the pattern anchored at the starting offset."""
    nfa = _NFA(backwards=False)
    return _minimise(nfa.determinise([nfa.add_pattern(pattern)]))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a single DFA that scans in reverse and accepts at the start of any pattern match."""
    if len(patterns) > 63:
        raise ValueError("One automaton takes at most 63 patterns")
    nfa = _NFA(backwards=True)
    nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimise(
        nfa.determinise([nfa.add_pattern(pattern) for pattern in patterns])
    )


@dataclass
class _NFA:
    """An NFA built from Python regex parse trees using Thompson's construction."""

    backwards: bool
    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=lambda: [[]])
    jumps: list[list[int]] = field(default_factory=lambda: [[]])

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern starting at node 0 and return its accepting node."""
        tree = syntax.parse(pattern.encode())
        return self._sequence(tree, self._node(0), tree.state.flags)

    def determinise(self, accept_nodes: Sequence[int]) -> Automaton:
        """Convert to a DFA using subset construction over byte equivalence classes."""
        byte_sets = list(
            {allowed for moves in self.moves for allowed, _ in moves} | {ANY_BYTE}
        )
        members = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
        _, samples, byte_class = np.unique(
            members, axis=0, return_index=True, return_inverse=True
        )
        reachable = [
            [
                self._closure(dst for allowed, dst in moves if byte in allowed)
                for byte in samples
            ]
            for moves in self.moves
        ]
        subsets = [self._closure([0])]
        state_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            for symbol in range(len(samples)):
                next_subset = frozenset().union(
                    *[reachable[node][symbol] for node in subset]
                )
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                transitions.append(state_ids[next_subset])
            if len(subsets) > MAX_STATES:
                raise ValueError(f"These patterns need more than {MAX_STATES} states")
        accepts = [
            sum(1 << i for i, node in enumerate(accept_nodes) if node in s)
            for s in subsets
        ]
        table = np.reshape(transitions, (len(subsets), -1))
        return Automaton(byte_class.ravel().astype(np.uint8), table, np.array(accepts))

    def _node(self, *predecessors: int) -> int:
        node = len(self.moves)
        self.moves.append([])
        self.jumps.append([])
        for predecessor in predecessors:
            self.jumps[predecessor].append(node)
        return node

    def _sequence(self, items, node: int, flags: int) -> int:
        for opcode, value in list(items)[:: -1 if self.backwards else 1]:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                node = self._sequence(
                    subpattern, node, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.BRANCH:
                node = self._node(
                    *[self._sequence(branch, node, flags) for branch in value[1]]
                )
            elif opcode is syntax.MAX_REPEAT:
                node = self._repeat(*value, node, flags)
            else:
                source, node = node, self._node()
                self.moves[source].append((_allowed_bytes(opcode, value, flags), node))
        return node

    def _repeat(
        self, min_count: int, max_count: int, subpattern, node: int, flags: int
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(subpattern, node, flags)
        if max_count is syntax.MAXREPEAT:
            loop = self._node(node)
            self.jumps[self._sequence(subpattern, loop, flags)].append(loop)
            return self._node(loop)
        for _ in range(max_count - min_count):
            node = self._node(node, self._sequence(subpattern, node, flags))
        return node

    def _closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.jumps[node]
        return frozenset(visited)


def _allowed_bytes(opcode, value, flags: int) -> frozenset[int]:
    """Return the bytes matched by a literal, range, character class or dot."""
    if opcode is syntax.ANY:
        return ANY_BYTE if flags & re.DOTALL else ANY_BYTE - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return ANY_BYTE - _allowed_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        charset = frozenset().union(
            *[_allowed_bytes(*item, flags) for item in value[negated:]]
        )
        return ANY_BYTE - charset if negated else charset
    if opcode is syntax.LITERAL:
        charset = bytes([value])
    elif opcode is syntax.RANGE:
        charset = bytes(range(value[0], value[1] + 1))
    else:
        raise ValueError(f"Patterns can't use {str(opcode).lower()}")
    return ANY_BYTE & frozenset(
        charset + charset.swapcase() if flags & re.IGNORECASE else charset
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement."""
    blocks, n_blocks = automaton.accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[automaton.transitions]])
        ids: dict[bytes, int] = {}
        blocks = np.array(
            [ids.setdefault(row.tobytes(), len(ids)) for row in signatures]
        )
        if len(ids) == n_blocks:
            break
        n_blocks = len(ids)
    _, representatives = np.unique(blocks, return_index=True)
    transitions = blocks[automaton.transitions[representatives]].astype(np.int32)
    return Automaton(
        automaton.byte_class, transitions, automaton.accepts[representatives]
    )
