import math
import random
from collections import Counter

import pytest

from rentmart.llm.backoff import compute_backoff_scores
from rentmart.llm.queries import run_backoff_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
    split_words,
)

COLUMNS = ("n_words", "log10_score", "n_backoffs", "n_unseen")


def count_ngrams(texts, order):
    """Count all n-grams up to ``order``. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in (split_words(text, lower=True) for text in texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def compute_expected_score(text, counts, order, leave_one_out):
    words = split_words(text, lower=True)
    held_out_counts = count_ngrams([text] * leave_one_out, order)
    log_score = n_backoffs = n_unseen = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        n_unseen += not ngram
        ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
        log_score += math.log10(
            ngram_count / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
        )
    return pytest.approx(
        (len(words), log_score + n_backoffs * math.log10(0.4), n_backoffs, n_unseen)
    )


def test_leave_one_out_scores_match_reference(spark):
    rng = random.Random(6)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(80), 60) for _ in range(60)]
        + ["Twin a b"] * 2
    )
    texts.append(generate_text(rng, 60_000))
    actual = collect_by_id(
        compute_backoff_scores(
            with_duplicate_and_null_ids(documents(spark, texts)), order=4
        ),
        *COLUMNS,
    )
    counts = count_ngrams(texts, 4)
    assert actual == {
        doc_id: compute_expected_score(text, counts, 4, True)
        for doc_id, text in enumerate(texts)
    }


def test_scores_with_training_corpus_match_known_values(spark):
    training_docs = documents(spark, ["a b c", "a b d", "b c"])
    result = compute_backoff_scores(
        documents(spark, ["A b c", "d b c", "zz", None]), training_docs
    )
    actual = collect_by_id(result, "log10_score", "perplexity")
    assert 10 ** actual[0][0] == pytest.approx(2 / 8 * 2 / 2 * 1 / 2)
    assert 10 ** actual[1][0] == pytest.approx(1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3))
    assert (actual[0][1], actual[2][1]) == pytest.approx((2, 8 / 0.4))
    assert actual[3] == (0, None)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    counts = count_ngrams(texts.values(), 3)
    expected = {
        doc_id: compute_expected_score(text, counts, 3, True)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(run_backoff_scores(spark, sample_dir), *COLUMNS) == expected


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone"]])
def test_handles_corpora_without_training_ngrams(spark, texts):
    actual = collect_by_id(
        compute_backoff_scores(documents(spark, texts), order=2), *COLUMNS
    )
    counts = count_ngrams(texts, 2)
    assert actual == {
        doc_id: compute_expected_score(text, counts, 2, True)
        for doc_id, text in enumerate(texts)
    }
