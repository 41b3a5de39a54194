"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

``learn_lexicon`` learns the terms and their strengths from labelled documents; a hand-written
``Lexicon`` also works. ``score_toxicity`` matches each distinct word of a block against the
lexicon's trie and checks a context window around every hit to distinguish quotation from abuse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, first, row_number

from rentmart.llm.levenshtein import NO_TERM, LexiconTrie
from rentmart.llm.texts import (
    Columns,
    TextBlock,
    build_binary_array,
    lengths_to_offsets,
    broadcast_with_code,
    flatten_binary_array,
    map_texts,
    lengths_to_parent_indices,
    find_run_starts,
)
from rentmart.operators.joins import broadcast_if_small
from rentmart.sources.workspace import checkpoint

WORD_BLOCK_BYTES = 2 << 20
MAX_TERM_LENGTH = 40
# Pseudo-count, in documents, for smoothing a word's toxic rate towards the corpus rate.
PRIOR_DOCUMENTS = 2
# Prior weight of a misspelling, as a fraction of its term's strength.
PRIOR_MISSPELLING = 0.8

# Leetspeak digits and the letters they replace.
DIGITS, THEIR_LETTERS = "013457", "oieast"
QUOTE_MARKS = '"“”„«»'
# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called word term quote sagte schrieb nannte wort dit écrit mot "
    "dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein toi vous eres usted".split()
)
QUOTE_WINDOW, CUE_WINDOW = 12, 3
# Strength multipliers for terms that are mentioned rather than used directly.
MENTION_WEIGHTS = {"quoted": 0.25, "reported": 0.5}

SCORES_SCHEMA = (
    "doc_id bigint, score double, "
    "hits array<struct<term: string, start: bigint, end: bigint, edits: int, context: string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """``strengths`` maps each single-word term to the probability that a text using it is toxic.

    ``misspelling`` is the default strength multiplier for fuzzy matches, with per-term overrides in
    ``misspelling_by_term``. ``ordinary`` is an allowlist of benign words that resemble a term, and
    ``base_rate`` is the score of a text without hits.
    """

    strengths: Mapping[str, float]
    misspelling: float = PRIOR_MISSPELLING
    ordinary: frozenset[str] = frozenset()
    base_rate: float = 0.0
    misspelling_by_term: Mapping[str, float] = field(default_factory=dict)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return doc_id, a toxicity ``score`` from 0 to 1 and the lexicon ``hits`` for each input row.

    Words are lowercased alphanumeric runs. A hit is ``quoted`` between nearby quote marks,
    ``addressed`` near a word such as "you", ``reported`` after one such as "said", and ``plain``
    otherwise. Each distinct term used is independent evidence (noisy-OR), counted twice if
    addressed. Quoted and reported mentions are down-weighted, and only the strongest counts.

    A null or empty text scores the base rate. Duplicate rows and rows with a null id are scored
    like any other. The score depends only on the text, and no shuffle is needed.
    """
    matcher = broadcast_with_code(docs.sparkSession, _LexiconMatcher(lexicon))
    return map_texts(
        docs,
        lambda block: matcher.value.score(block),
        SCORES_SCHEMA,
        block_bytes=WORD_BLOCK_BYTES,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    min_strength: float = 0.6,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn a lexicon from the documents that appear in ``labels`` (doc_id, toxic 0 or 1).

    Words whose smoothed toxic rate reaches ``min_strength`` are candidates, and are ranked by
    strength within each toxic document. A term must rank first in some document, or be strong and
    co-occur with different top-ranked words. This excludes words that merely co-occur with a real
    term, such as those of a heavily duplicated text. The ``max_terms`` terms found in the most
    toxic documents are kept. Null labels are ignored, and duplicate labels resolve to the maximum.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = checkpoint(
        doc_labels.agg((F.max("toxic").cast("int") > 0).alias("is_toxic"))
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    n_labels, n_toxic = doc_labels.agg(count("*"), count_if("is_toxic")).first()
    toxic_rate = (n_toxic + 0.5) / (n_labels + 5)

    folding_table = _build_folding_table()
    strength = (col("toxic") + PRIOR_DOCUMENTS * toxic_rate) / (
        col("docs") + PRIOR_DOCUMENTS
    )
    vocabulary = checkpoint(
        _count_words(labelled_docs, folding_table).withColumn("strength", strength)
    )
    candidates = vocabulary.filter(
        col("strength") >= max(min_strength, (1 + toxic_rate) / 2)
    )
    doc_candidates = _explode_words(
        labelled_docs.filter("is_toxic"), folding_table
    ).join(broadcast_if_small(candidates.select("word", "strength")), "word")
    strength_window = Window.partitionBy("doc_id").orderBy(desc("strength"), "word")
    rank, top_word = (
        column.over(strength_window) for column in (row_number(), first("word"))
    )
    ranked_candidates = checkpoint(
        doc_candidates.withColumns({"rank": rank, "winner": top_word})
    )
    is_strong = col("strength") >= (1 + min_strength) / 2
    is_selected = (F.min("rank") == 1) | is_strong & (
        F.min("winner") != F.max("winner")
    )
    selected_terms = (
        ranked_candidates.groupBy("word", "strength")
        .agg(count("*").alias("votes"), is_selected.alias("convinces"))
        .filter("convinces")
        .orderBy(desc("votes"), "word")
    )
    strengths = {
        _decode_word(row.word): row.strength for row in selected_terms.take(max_terms)
    }

    allowlist, fuzzy_weights = _calibrate_fuzzy_matches(
        vocabulary, list(strengths), toxic_rate
    )
    n_covered = ranked_candidates.filter("rank = 1").count()
    base_rate = (n_toxic - n_covered + 0.5) / (n_labels - n_covered + 5)
    return Lexicon(strengths, PRIOR_MISSPELLING, allowlist, base_rate, fuzzy_weights)


def _count_words(labelled_docs: DataFrame, folding_table: np.ndarray) -> DataFrame:
    """Compute each word's document frequency overall (``docs``) and in toxic documents (``toxic``)."""

    def count_block(block: TextBlock) -> Columns:
        words = _BlockWords(block, folding_table)
        word_ids, rows = words.distinct_per_text()
        is_toxic = block.rows["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        run_starts = find_run_starts(word_ids)
        return {
            "word": words.distinct.take(word_ids[run_starts]),
            "docs": np.diff(run_starts, append=len(word_ids)),
            "toxic": np.add.reduceat(is_toxic.astype(np.int64), run_starts),
        }

    schema = "word binary, docs bigint, toxic bigint"
    return (
        map_texts(labelled_docs, count_block, schema, ["is_toxic"], WORD_BLOCK_BYTES)
        .groupBy("word")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    )


def _explode_words(docs: DataFrame, folding_table: np.ndarray) -> DataFrame:
    def explode_block(block: TextBlock) -> Columns:
        words = _BlockWords(block, folding_table)
        word_ids, rows = words.distinct_per_text()
        return {
            "doc_id": block.rows["doc_id"].take(rows),
            "word": words.distinct.take(word_ids),
        }

    return map_texts(docs, explode_block, "doc_id bigint, word binary")


def _calibrate_fuzzy_matches(
    vocabulary: DataFrame, terms: list[str], toxic_rate: float
) -> tuple[frozenset[str], dict[str, float]]:
    """Return an allowlist of benign words that resemble a term, and per-term fuzzy match weights.

    Fuzzy matches seen in only one training document serve as a proxy for unseen ones. Weights are
    estimated per term, so a term with many false positives does not penalize the others.
    """
    trie = LexiconTrie(terms)

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, edits = trie.nearest(*_to_code_points(batch["word"]))
            annotated_batch = batch.append_column("term", pa.array(term_ids))
            yield annotated_batch.filter((term_ids != NO_TERM) & (edits > 0))

    schema = "word binary, docs bigint, toxic bigint, term bigint"
    fuzzy_matches = checkpoint(
        vocabulary.select("word", "docs", "toxic").mapInArrow(
            find_fuzzy_matches, schema
        )
    )
    benign_words = fuzzy_matches.filter(2 * col("toxic") < col("docs")).select("word")
    singleton_counts = (
        fuzzy_matches.filter("docs = 1").groupBy("term").agg(count("*"), F.sum("toxic"))
    )
    weights = {}
    prior = PRIOR_DOCUMENTS * PRIOR_MISSPELLING
    for term_id, n_matches, n_toxic in singleton_counts.collect():
        excess_toxic = max(0.0, (n_toxic - n_matches * toxic_rate) / (1 - toxic_rate))
        weights[terms[term_id]] = (excess_toxic + prior) / (n_matches + PRIOR_DOCUMENTS)
    return frozenset(_decode_word(row.word) for row in benign_words.collect()), weights


def _build_folding_table() -> np.ndarray:
    """Map each code point below U+10000 to its normalized character, or 0 if not alphanumeric."""
    chars = [
        chr(code).lower()[0] if chr(code).isalnum() else "\0" for code in range(1 << 16)
    ]
    folded = "".join(chars).translate(str.maketrans(DIGITS, THEIR_LETTERS))
    return np.frombuffer(folded.encode("utf-16-le"), "<u2")


def _decode_word(word: bytes) -> str:
    return bytes(word).decode("utf-16-le")


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(words)
    return data.view("<u2"), offsets // 2


class _BlockWords:
    """A block's normalized words, dictionary-encoded against ``distinct``. Offsets are in code points."""

    def __init__(self, block: TextBlock, folding_table: np.ndarray):
        self.points = np.frombuffer(
            block.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.text_bounds = block.bounds - lengths_to_offsets(
            block.count(block.continuations())
        )
        chars = folding_table.take(self.points, mode="clip")
        in_word = chars != 0
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        words = build_binary_array(
            chars[in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary.cast(pa.binary())

    def distinct_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (word id, row) pairs sorted by word id, skipping words too long to be terms."""
        is_short = self.ends - self.starts <= MAX_TERM_LENGTH
        pairs = np.sort(
            (
                self.numbers.astype(np.int64) << 32
                | lengths_to_parent_indices(np.diff(self.bounds))
            )[is_short]
        )
        pairs = pairs[find_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def among(self, words: frozenset[str]) -> np.ndarray:
        """Return a mask of the distinct words that are in ``words``."""
        value_set = pa.array([word.encode("utf-16-le") for word in words], pa.binary())
        return pc.is_in(self.distinct, value_set).to_numpy(zero_copy_only=False)

    def contexts(self, hit_positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Classify each hit, given by word position and row, as quoted, addressed, reported or plain."""
        text_starts = self.bounds[rows]
        text_ends = self.bounds[rows + 1]

        def has_nearby_cue(cues: frozenset[str], before: int, after: int) -> np.ndarray:
            cue_positions = np.flatnonzero(self.among(cues)[self.numbers])
            low = np.maximum(hit_positions - before, text_starts)
            high = np.minimum(hit_positions + after + 1, text_ends)
            return cue_positions.searchsorted(high) > cue_positions.searchsorted(low)

        quote_offsets = np.flatnonzero(
            np.isin(self.points, list(map(ord, QUOTE_MARKS)), kind="sort")
        )
        left = np.maximum(hit_positions - QUOTE_WINDOW, text_starts)
        right = np.minimum(hit_positions + QUOTE_WINDOW, text_ends - 1)
        quotes_before_hit = quote_offsets.searchsorted(self.starts[hit_positions])
        quotes_before_text, quotes_through_text = (
            quote_offsets.searchsorted(self.text_bounds[rows + n]) for n in (0, 1)
        )
        # Allow for punctuation between the window's outermost word and the quote mark.
        has_open_quote = quotes_before_hit > quote_offsets.searchsorted(
            self.starts[left] - 2
        )
        has_close_quote = quotes_before_hit < np.minimum(
            quote_offsets.searchsorted(self.ends[right] + 3), quotes_through_text
        )
        is_quoted = (
            ((quotes_before_hit - quotes_before_text) % 2 == 1)
            & has_open_quote
            & has_close_quote
        )
        is_addressed = has_nearby_cue(SECOND_PERSON_WORDS, CUE_WINDOW, CUE_WINDOW)
        is_reported = has_nearby_cue(REPORTED_SPEECH_WORDS, CUE_WINDOW, 0)
        conditions = {
            "quoted": is_quoted,
            "addressed": is_addressed,
            "reported": is_reported,
        }
        return np.select(list(conditions.values()), list(conditions), "plain")


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.folding = _build_folding_table()
        folded_to_term = {self._fold(term): term for term in lexicon.strengths}
        if invalid_terms := [
            term for word, term in folded_to_term.items() if not word or "\0" in word
        ]:
            raise ValueError(f"Each term must be one word: {invalid_terms}")
        self.terms = list(folded_to_term.values())
        self.trie = LexiconTrie(list(folded_to_term))
        self.ordinary = frozenset(map(self._fold, lexicon.ordinary))

    def score(self, block: TextBlock) -> Columns:
        words = _BlockWords(block, self.folding)
        term_ids, edits = self.trie.nearest(*_to_code_points(words.distinct))
        matched_ids = np.flatnonzero(term_ids != NO_TERM)
        matched_words = map(_decode_word, words.distinct.take(matched_ids).to_pylist())
        term_ids[matched_ids[[word in self.ordinary for word in matched_words]]] = (
            NO_TERM
        )
        hit_positions = np.flatnonzero((term_ids != NO_TERM)[words.numbers])
        rows = words.bounds.searchsorted(hit_positions, "right") - 1
        hits = zip(
            [self.terms[term_id] for term_id in term_ids[words.numbers[hit_positions]]],
            (words.starts[hit_positions] - words.text_bounds[rows]).tolist(),
            (words.ends[hit_positions] - words.text_bounds[rows]).tolist(),
            edits[words.numbers[hit_positions]].tolist(),
            words.contexts(hit_positions, rows).tolist(),
            strict=True,
        )
        hits_by_row = [[] for _ in range(len(block))]
        for row, hit in zip(rows, hits, strict=True):
            hits_by_row[row].append(hit)
        return {"score": list(map(self._combine, hits_by_row)), "hits": hits_by_row}

    def _combine(self, hits: list[tuple]) -> float:
        evidence: dict[str | None, float] = {}
        for term, _, _, edits, context in hits:
            fuzzy_weight = self.lexicon.misspelling_by_term.get(
                term, self.lexicon.misspelling
            )
            strength = self.lexicon.strengths[term] * (fuzzy_weight if edits else 1)
            if context == "addressed":
                strength = 1 - (1 - strength) ** 2
            key = None if context in MENTION_WEIGHTS else term
            evidence[key] = max(
                evidence.get(key, 0), strength * MENTION_WEIGHTS.get(context, 1)
            )
        return 1 - math.prod(
            1 - prob for prob in [self.lexicon.base_rate, *evidence.values()]
        )

    def _fold(self, word: str) -> str:
        code_points = np.array(list(map(ord, word)), np.int64)
        return _decode_word(self.folding.take(code_points, mode="clip").tobytes())
