"""Vectorized text processing within a Spark task: byte blocks, word splitting and 64-bit hashes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
HASH_BASE = 0x9E3779B97F4A7C15

Columns = Mapping[str, Sequence]


@dataclass(frozen=True)
class Words:
    """The byte ranges of the words in a block, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class TextBlock:
    """A record batch with its texts in one UTF-8 buffer, each followed by a terminator byte."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TextBlock:
        return cls(batch, *flatten_binary_array(batch["text"]))

    def __len__(self) -> int:
        return len(self.rows)

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1] - 1].tobytes()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its terminator."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def blanks(self) -> np.ndarray:
        return self.between("\t", "\r") | (self.data == ord(" "))

    def continuations(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        edges = np.flatnonzero(np.diff(self.blanks(), prepend=True))
        return Words(edges[::2], edges[1::2], np.searchsorted(edges[::2], self.bounds))

    def word_hashes(self, words: Words, lower: bool = False) -> np.ndarray:
        """Hash each word, lowercasing ASCII letters first if ``lower`` is set."""
        data = self.data + self.between("A", "Z") * np.uint8(32) if lower else self.data
        return RangeHasher(data).between(words.starts, words.ends)


class RangeHasher:
    """Position-independent polynomial hash of any range of an unsigned array, in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers[:-1] * values, out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(pow(HASH_BASE, -len(powers), 1 << 64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of size ``width``, indexed by start offset."""
        sums = self._sums[width:] - self._sums[:-width]
        sums *= self._inverses[:-width]
        sums += np.uint64(width)
        return mix64(sums)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at the given element offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches into blocks that exceed ``block_bytes`` by less than one text."""
    for batch in filter(len, batches):
        block_starts = find_run_starts(
            flatten_binary_array(batch["text"])[1][:-1] // block_bytes
        ).tolist()
        for start, stop in pairwise([*block_starts, len(batch)]):
            yield TextBlock.of(batch[start:stop])


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its code, since executors may not have this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledByValue:
    pickled: bytes

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def text_bytes(end: bytes = b"\n") -> Column:
    """Encode ``text`` for ``TextBlock``, appending ``end``. Null is empty; invalid UTF-8 is U+FFFD."""
    valid_text = make_valid_utf8(coalesce(col("text"), lit("")))
    return concat(valid_text.cast("binary"), lit(end)).alias("text")


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBlock], Columns],
    schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
    end: bytes = b"\n",
) -> DataFrame:
    """Apply ``func`` to blocks of whole texts, about ``block_bytes`` at a time.

    ``passthrough_cols`` are available in ``block.rows``. Any that ``func`` does not return are
    copied to its output, which must then have one row per text.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            passthrough = {name: block.rows[name] for name in passthrough_cols}
            yield pa.RecordBatch.from_pydict(
                {**passthrough, **func(block)}, arrow_schema
            )
        # The Python worker outlives the task, so release unused memory for the executor JVM to use.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return docs.select(*passthrough_cols, text_bytes(end)).mapInArrow(
        map_partition, schema
    )
