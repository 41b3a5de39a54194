import hashlib
import random
import re
from collections import defaultdict

import pytest

from rentmart.llm.queries import run_repeat_removal
from rentmart.llm.repeats import RepeatFinder
from rentmart.llm.suffix_array import DIVERSE, EnhancedSuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
)


def compute_expected_removal(texts, min_length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return results


def compute_expected_maximal_repeats(texts, min_length):
    """Find occurrences of left- and right-maximal repeats, treating text boundaries as unique."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                left = text[start - 1 : start] or doc_id
                right = text[end : end + 1] or doc_id
                occurrences_by_substring[text[start:end]].append(
                    (doc_id, start, left, right)
                )
    return {
        (hashlib.md5(substring.encode()).digest(), doc_id, start, len(substring))
        for substring, occurrences in occurrences_by_substring.items()
        if len({entry[2] for entry in occurrences}) > 1
        and len({entry[3] for entry in occurrences}) > 1
        for doc_id, start, _, _ in occurrences
    }


def generate_repetitive_texts():
    rng = random.Random(13)
    passage = generate_text(rng, 40)
    article = generate_text(rng, 300)
    texts = EDGE_CASE_TEXTS + [
        apply_random_edits(rng, article, rng.randrange(8)) for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(9))}{passage}{generate_text(rng, n % 9)}"
        for n in range(60)
    ]
    texts += [passage.encode()[:n].decode(errors="ignore") for n in (99, 100, 101)]
    texts += [
        "".join(rng.choices(["ab", "a", "é"], [30, 1, 1], k=300)) for _ in range(10)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "length, shard_bytes", [(100, 1 << 22), (100, 3000), (7, 20_000)]
)
def test_removal_matches_sliding_window_reference(spark, length, shard_bytes):
    texts = generate_repetitive_texts()
    if shard_bytes > 1 << 20:
        long_text = generate_text(random.Random(1), 100_000)
        texts += [long_text, long_text[1000:]]
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    result = RepeatFinder(length, shard_bytes).remove_repeats(docs).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    }
    assert actual == compute_expected_removal(dict(enumerate(texts)), length)


def test_finds_all_occurrences_of_maximal_repeats(spark):
    rng = random.Random(14)
    texts = ["".join(rng.choices(["abc", "ab", "cab", "d"], k=25)) for _ in range(12)]
    texts += [texts[0], "a" * 20]
    actual = RepeatFinder(6).occurrences(documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        compute_expected_maximal_repeats(texts, 6)
    )


def test_occurrences_do_not_depend_on_reach_or_shard_size(spark):
    rng = random.Random(15)
    texts = ["".join(rng.choices(["abc", "ab", "cab", "d"], k=25)) for _ in range(12)]
    texts += [texts[0], texts[0][:24], texts[0][:8], "a" * 20]
    actual = (
        RepeatFinder(6, shard_bytes=100)
        .occurrences(documents(spark, texts), reach=8)
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        compute_expected_maximal_repeats(texts, 6)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 22, 3000])
def test_long_repeat_containing_shorter_repeat_is_not_split(spark, shard_bytes):
    rng = random.Random(16)
    passage = "".join(rng.choices("abcdefgh ", k=5000))
    line = passage[2000:2200]
    texts = [passage] * 12 + [f"<{line}>", f"[{line}]"]
    expected = [(passage, doc_id, 0) for doc_id in range(12)]
    expected += [(line, doc_id, text.index(line)) for doc_id, text in enumerate(texts)]
    actual = (
        RepeatFinder(100, shard_bytes).occurrences(documents(spark, texts)).collect()
    )
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == {
        (hashlib.md5(text.encode()).digest(), doc_id, start, len(text))
        for text, doc_id, start in expected
    }


def test_lcp_interval_scan_matches_known_values():
    text = b"xabcyabcwabcyz"
    suffix_array = EnhancedSuffixArray(
        [text[i:] for i in range(len(text))], [DIVERSE, *text[:-1]]
    )
    repeats = {
        (r.length, *sorted(suffix_array.order[r.low : r.high]))
        for r in suffix_array.maximal_repeats(2)
    }
    assert repeats == {(3, 1, 5, 9), (4, 1, 9)}


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in compute_expected_removal(
            load_sample_texts(sample_dir), 100
        ).items()
    }
    result = run_repeat_removal(spark, sample_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "short", "short"]])
def test_handles_empty_corpus_and_texts_below_min_length(spark, texts):
    result = RepeatFinder().remove_repeats(documents(spark, texts))
    actual = collect_by_id(result, "n_bytes", "removed", "kept")
    assert actual == compute_expected_removal(dict(enumerate(texts)), 100)
