"""Batch tokenization of text blocks, calling the tokenizer once per distinct piece of text."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from rentmart.llm.texts import (
    TextBlock,
    build_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    mix64,
)

# About one million piece cache slots: 60 MB per worker with two-byte token ids.
SLOT_BITS = 20
SLOT_KEY_BYTES = 24
SLOT_IDS = 16
# Terminates each text in a block. It never occurs in valid UTF-8 and encodes to the EOS id.
END_BYTE = b"\xff"
CLOSING_MARKS = b",.!?;:"
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def _build_byte_alphabet() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, count(256))
    chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in chars
    )


BYTE_ALPHABET = _build_byte_alphabet()


class BlockEncoder:
    """Encodes each text to exactly the ids the tokenizer would produce, followed by ``eos_id``.

    A byte-level tokenizer pre-tokenizes its input into words before applying merges, so texts are
    split at guaranteed pre-token boundaries and the ids of each piece are cached. Any other
    tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuttable = _splits_like_gpt2(json.loads(tokenizer_json))
        self._end_id = eos_id
        # Initialize the cache lazily so it is not serialized to the executors.
        self._memory: _PieceCache | None = None
        self.n_ids = max(*self._tokenizer.get_vocab().values(), eos_id) + 1

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        if self._cuttable:
            is_boundary[1:-1] = _find_safe_splits(block)
        is_boundary[block.bounds] = is_boundary[block.bounds[1:] - 1] = True
        offsets = np.flatnonzero(is_boundary)
        pieces = build_binary_array(block.data, offsets).dictionary_encode()
        self._memory = self._memory or _PieceCache(self.n_ids)
        encoded = self._memory.look_up(pieces.dictionary, self._encode_piece)
        id_bytes, id_offsets = flatten_binary_array(encoded.take(pieces.indices))
        return (
            id_bytes.view(np.uint32),
            np.diff(id_offsets[np.searchsorted(offsets, block.bounds)]) // 4,
        )

    def _encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece. Plain words need no pre-tokenization and go directly to the model."""
        if piece == END_BYTE:
            return [self._end_id]
        text = piece.decode()
        if self._cuttable and PLAIN_WORD.fullmatch(text):
            byte_level_text, _ = codecs.charmap_decode(piece, "strict", BYTE_ALPHABET)
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _PieceCache:
    """Direct-mapped cache of token ids for short pieces. A collision evicts the existing entry.

    Slots are addressed by hash but store the piece's bytes and length, so there are no false hits.
    """

    def __init__(self, vocab_size: int):
        self.keys = np.zeros((1 << SLOT_BITS, SLOT_KEY_BYTES // 8), np.uint64)
        self.ids = np.zeros((1 << SLOT_BITS, SLOT_IDS), np.min_scalar_type(vocab_size))
        self.counts = np.zeros(1 << SLOT_BITS, np.uint8)

    def look_up(
        self, pieces: pa.Array, encode: Callable[[bytes], list[int]]
    ) -> pa.Array:
        """Return each piece's token ids as uint32 bytes. Misses are encoded, and cached if they fit."""
        data, offsets = flatten_binary_array(pieces)
        lengths = np.minimum(np.diff(offsets), SLOT_KEY_BYTES).astype(np.uint8)
        key_bytes = _gather_padded_rows(
            data, offsets[:-1], SLOT_KEY_BYTES
        ) * _prefix_mask(lengths, SLOT_KEY_BYTES)
        key_bytes[:, -1] = lengths
        keys = key_bytes.view(np.uint64)
        hashes = reduce(lambda acc, word: mix64(acc + word), keys.T, np.uint64(0))
        slots = (hashes >> (64 - SLOT_BITS)).astype(np.intp)
        is_miss = reduce(np.logical_or, (self.keys.take(slots, axis=0) != keys).T)

        misses = np.flatnonzero(is_miss)
        hits = np.flatnonzero(~is_miss)
        hit_counts = self.counts[slots[hits]]
        hit_ids = self.ids.take(slots[hits], axis=0)[_prefix_mask(hit_counts, SLOT_IDS)]
        encoded = list(map(encode, pieces.take(misses).to_numpy(zero_copy_only=False)))
        miss_counts = np.fromiter(map(len, encoded), np.int64)
        miss_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)

        cacheable = np.flatnonzero(
            (lengths[misses] < SLOT_KEY_BYTES) & (miss_counts <= SLOT_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_insert = cacheable[first_indices]
        self.keys[target_slots], self.counts[target_slots] = (
            keys[misses[to_insert]],
            miss_counts[to_insert],
        )
        self.ids[target_slots] = _gather_padded_rows(
            miss_ids, lengths_to_offsets(miss_counts)[to_insert], SLOT_IDS
        )

        order = np.empty(len(pieces), np.int64)
        order[np.r_[hits, misses]] = np.arange(len(pieces))
        return build_binary_array(
            np.r_[hit_ids, miss_ids], lengths_to_offsets(np.r_[hit_counts, miss_counts])
        ).take(order)


def _gather_padded_rows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Gather a row of ``width`` values from each start offset, zero-padding past the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with ``width`` columns, where row ``i`` has its first ``counts[i]`` set."""
    return np.tri(width + 1, width, -1, bool).take(counts, axis=0)


def _splits_like_gpt2(config: dict) -> bool:
    """Check that the tokenizer uses the byte-level split pattern and encodes pieces independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_never_split, config.get("added_tokens", [])))
    )


def _is_never_split(added: dict) -> bool:
    """Check that an added token always falls within a single piece that is not a plain word."""
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    split_chars = set(added["content"]) & set(CLOSING_MARKS.decode() + " \n")
    return not (
        is_context_sensitive or split_chars or PLAIN_WORD.fullmatch(added["content"])
    )


def _find_safe_splits(block: TextBlock) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries, covering every byte except the first.

    The pattern always splits at a space or newline after a visible character, after a newline
    between two visible characters, and at punctuation after a letter.
    """
    data = block.data
    is_visible = block.between("!", "~")
    # U+00C0 to U+07FF (accented Latin and many other scripts) contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = np.logical_or.reduce([data == mark for mark in CLOSING_MARKS])
    is_letter = block.between("a", "z") | block.between("A", "Z")
    is_boundary = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[1:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary
