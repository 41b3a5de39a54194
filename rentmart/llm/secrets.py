"""Secret scanning with a single automaton for all rules.

The rules are compiled into one minimal automaton that scans the bytes once, in reverse, and marks
where a match of any rule starts. Its cost per byte is independent of the number of rules. Only the
matches are then scanned forwards to find where they end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rentmart.llm.automata import SEPARATOR, compile_anchored, compile_start_finder
from rentmart.llm.texts import Columns, TextBlock, map_texts

SCAN_BLOCK_BYTES = 1 << 20
FINDINGS_SCHEMA = (
    "doc_id bigint, "
    "findings array<struct<kind: string, start: bigint, value_start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule matching a ``value`` of at least ``min_length`` bytes after an optional ``lead`` prefix.

    Patterns support literals, character classes, dots, groups, alternation, greedy quantifiers and
    ``(?i:...)``. They match bytes, so character classes should be ASCII.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.value})"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule("google_api_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=~-]+", min_length=20, lead=r"Bearer +"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and its ``findings``, sorted by start and rule.

    Each rule's matches are leftmost-longest and non-overlapping; matches of different rules may
    overlap. A match whose value is too short consumes its input but is not reported. ``start``,
    ``value_start`` and the exclusive ``end`` are code point offsets.

    Null and empty texts have no findings. Duplicate rows and rows with a null id are scanned like
    any other, and other columns are ignored. No shuffle is required.
    """
    scanner = _Scanner(rules)
    return map_texts(
        docs, scanner.scan, FINDINGS_SCHEMA, block_bytes=SCAN_BLOCK_BYTES, end=SEPARATOR
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.finder = compile_start_finder([rule.pattern for rule in rules])
        self.wholes = [compile_anchored(rule.pattern) for rule in rules]
        self.leads = [compile_anchored(rule.lead) for rule in rules]

    def scan(self, block: TextBlock) -> Columns:
        findings = [[] for _ in range(len(block))]
        continuations = np.flatnonzero(block.continuations())
        for start, rule_idx, value_start, end in sorted(self._matches(block.data)):
            row = block.row_at(start)
            byte_offsets = np.array([block.bounds[row], start, value_start, end])
            doc_start, *char_offsets = (
                byte_offsets - np.searchsorted(continuations, byte_offsets)
            ).tolist()
            findings[row].append(
                (
                    self.rules[rule_idx].kind,
                    *[offset - doc_start for offset in char_offsets],
                )
            )
        return {"findings": findings}

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        states = self.finder.states_after(data[::-1])[::-1]
        starts = np.flatnonzero((self.finder.accepts != 0)[states])
        rule_masks = self.finder.accepts[states[starts]]
        for rule_idx, rule in enumerate(self.rules):
            end = 0
            for start in starts[rule_masks >> rule_idx & 1 == 1].tolist():
                if start >= end:
                    end = self.wholes[rule_idx].longest_match(data, start)
                    value_start = self.leads[rule_idx].longest_match(data[:end], start)
                    if end - value_start >= rule.min_length:
                        yield start, rule_idx, value_start, end
