"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

# Left-diversity sentinel: a suffix cannot be extended to the left, or the preceding bytes differ.
DIVERSE = -1


@dataclass(slots=True)
class LcpInterval:
    """The suffixes ``order[low:high]``, whose longest common prefix (LCP) is ``length`` bytes.

    ``before`` is their common preceding byte, or ``DIVERSE`` if there is none. ``heads`` holds the
    earliest suffix of each child in the LCP interval tree.
    """

    length: int
    low: int
    before: int
    heads: list[int]
    high: int = 0

    def adopt(self, before: int, head: int) -> None:
        self.heads.append(head)
        if before != self.before:
            self.before = DIVERSE


class EnhancedSuffixArray:
    """A suffix array (``order``) and its LCP array (``lcp``). Suffixes are indexed in text order."""

    def __init__(self, suffixes: Sequence[bytes], before: Sequence[int]):
        self.before = before
        self.order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        self.lcp = [
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in pairwise(self.order)
        ]

    def maximal_repeats(self, min_length: int) -> Iterator[LcpInterval]:
        """Yield the left-diverse intervals with an LCP of at least ``min_length``.

        A single stack-based scan traverses the interval tree bottom-up. Every interval is
        right-maximal, so those that are also left-maximal are the maximal repeats.
        """
        stack: list[LcpInterval] = []
        for rank, (head, lcp_length) in enumerate(zip(self.order, [*self.lcp, 0])):
            low, before = rank, self.before[head]
            while stack and stack[-1].length > lcp_length:
                interval = stack.pop()
                interval.adopt(before, head)
                interval.high = rank + 1
                if interval.before == DIVERSE:
                    yield interval
                low = interval.low
                before = interval.before
                head = min(interval.heads)
            if stack and stack[-1].length == lcp_length:
                stack[-1].adopt(before, head)
            elif lcp_length >= min_length:
                stack.append(LcpInterval(lcp_length, low, before, [head]))


def common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    if a[:length] == b[:length]:
        return length
    diff_bits = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return length - (diff_bits.bit_length() + 7) // 8
