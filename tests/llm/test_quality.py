import random
import re
from collections import Counter

import numpy as np
import pytest

from rentmart.llm.quality import fit_beta_prior, evaluate_documents
from rentmart.llm.queries import run_host_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
    split_words,
)

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, n, vocabulary=3) for n in (7, 8, 9, 40, 200, 300_000)
    ]
    texts += [
        generate_numbered_words(0, 19),
        generate_numbered_words(0, 20),
        "a#b *$ %&|<> !",
    ]
    texts += [
        f"{generate_numbered_words(0, stop)} {generate_numbered_words(0, 15)}"
        for stop in (84, 85)
    ]
    actual = collect_by_id(evaluate_documents(documents(spark, texts)), *METRIC_COLUMNS)
    assert actual == dict(enumerate(map(compute_expected_metrics, texts)))
    assert [actual[len(texts) - offset][-1] for offset in (5, 4, 2, 1)] == [
        True,
        False,
        True,
        False,
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    result = run_host_quality(spark, sample_dir)
    expected = {
        doc_id: compute_expected_metrics(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    assert collect_by_id(result, *METRIC_COLUMNS) == expected
    labelled_df = result.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.filter("kept != (quality = 1 AND NOT base_failed)").isEmpty()


def test_blocks_low_quality_host_only_with_enough_documents(spark):
    hosts = {
        "https://WWW.Spam.test/a?b": (80, 20),
        "unlucky.test": (2, 1),
        None: (30, 1),
    }
    hosts |= {f"good{n}.test": (n % 3, 30) for n in range(30)}
    rows = [
        (url, text)
        for url, (n_failing, n_passing) in hosts.items()
        for text in ["short"] * n_failing + [generate_numbered_words(0, 30)] * n_passing
    ]
    schema = "doc_id long, url string, text string"
    docs = spark.createDataFrame([(None, *row) for row in rows], schema)
    result = evaluate_documents(docs, origin="url").collect()
    assert len(result) == len(rows)
    kept_counts = Counter(row.host for row in result if row.kept)
    assert (
        kept_counts["spam.test"],
        kept_counts["unlucky.test"],
        kept_counts[None],
    ) == (0, 1, 1)
    assert kept_counts["good2.test"] == 30
    assert {row.host for row in result if row.host_blocked} == {"spam.test"}


def test_reports_failed_rules_by_name(spark):
    texts = [
        generate_numbered_words(0, 30).replace(" ", " | "),
        "LOUD " + generate_numbered_words(0, 30).replace("w", "WORD"),
    ]
    failed_rules = collect_by_id(
        evaluate_documents(documents(spark, [*texts, "a\na\na"])), "failed_rules"
    )
    assert failed_rules == {
        0: (["symbols"],),
        1: (["capitals"],),
        2: (["too_short", "repeated_lines"],),
    }


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    rows = np.c_[
        doc_counts, rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    ].tolist()
    prior = fit_beta_prior(spark.createDataFrame(rows, "documents long, failures long"))
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
