import random
from collections import Counter

import pytest

from rentmart.llm import mixing
from rentmart.llm.mixing import Mixture, calibrate, describe_documents, sample_mixture
from rentmart.llm.queries import run_raked_mixture
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

DOC_METADATA_SCHEMA = (
    "doc_id long, source string, lang string, topic long, n_tokens long"
)
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 1, 1: 1, 2: 2},
}


def generate_doc_metadata(spark, n_docs):
    rng = random.Random(4)
    sources = rng.choices(["web", "books", None, "unwanted"], [6, 2, 2, 1], k=n_docs)
    rows = [
        (
            doc_id,
            source,
            "en" if rng.random() < (0.8 if source == "web" else 0.4) else "de",
        )
        for doc_id, source in enumerate(sources)
    ]
    metadata_rows = [(*row, rng.randrange(3), rng.randrange(500)) for row in rows]
    return spark.createDataFrame(metadata_rows, DOC_METADATA_SCHEMA)


def test_sample_matches_all_target_marginals(spark):
    metadata_df = with_conflicting_columns(generate_doc_metadata(spark, 40_000))
    result = sample_mixture(
        metadata_df, Mixture(targets=TARGETS, token_share=0.3)
    ).collect()
    token_budget = 0.3 * sum(row.n_tokens for row in result)
    assert len(result) == 40_000
    for dimension, weights in TARGETS.items():
        expected_tokens = Counter()
        sampled_tokens = Counter()
        for row in result:
            expected_tokens[row[dimension]] += row.n_tokens * row.probability
            sampled_tokens[row[dimension]] += row.n_tokens * row.sampled
        for value in expected_tokens:
            target = token_budget * weights.get(value, 0) / sum(weights.values())
            assert expected_tokens[value] == pytest.approx(target, rel=1e-4)
            assert sampled_tokens[value] == pytest.approx(target, rel=0.05)


def test_local_and_distributed_raking_match_known_values(spark, monkeypatch):
    # Independent marginals of 3:1 and 2:1 are raked to 1:1, so each cell contributes 30 tokens.
    cells = [("a", "en", 600), ("a", None, 300), ("b", "en", 200), ("b", None, 100)]
    metadata_df = spark.createDataFrame(
        [(0, s, lang, 0, n) for s, lang, n in cells], DOC_METADATA_SCHEMA
    )
    mixture = Mixture(dimensions=("source", "lang"), token_share=0.1, smoothing=0)
    expected = [(*cell, 30 / cell[2]) for cell in cells]
    assert_same_rows(calibrate(metadata_df, mixture), expected)
    monkeypatch.setattr(mixing, "fits_in_memory", lambda cells: False)
    assert_same_rows(calibrate(metadata_df, mixture), expected)


def test_fully_samples_rare_strata_and_handles_duplicates_and_nulls(spark):
    rows = [(1, "big", None, None, 450)] * 2 + [(None, "small", None, None, 100)]
    rows.append((3, "hollow", None, None, None))
    mixture = Mixture(dimensions=("source",), smoothing=0)
    result = sample_mixture(
        spark.createDataFrame(rows, DOC_METADATA_SCHEMA), mixture
    ).collect()
    outcome_counts = Counter(
        (row.source, round(row.probability, 4), row.sampled) for row in result
    )
    assert {outcome[:2]: n for outcome, n in outcome_counts.items()} == {
        ("big", 0.2778): 2,
        ("small", 1): 1,
        ("hollow", 0): 1,
    }


def test_warns_when_raking_does_not_converge(spark):
    with pytest.warns(UserWarning, match="Raking still moved"):
        calibrate(
            generate_doc_metadata(spark, 200), Mixture(targets=TARGETS, max_sweeps=1)
        )


def test_topics_group_documents_by_vocabulary(spark):
    rng = random.Random(5)
    topic_texts = [
        " ".join(f"theme{n % 6}{w}" for w in generate_text(rng, 400).split())
        for n in range(60)
    ]
    texts = topic_texts + EDGE_CASE_TEXTS + [generate_text(rng, 200_000)]
    actual = collect_by_id(
        describe_documents(documents(spark, texts)), "topic", "n_tokens"
    )
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    dominant_topics = [
        Counter(actual[n][0] for n in range(t, 60, 6)).most_common(1)[0]
        for t in range(6)
    ]
    assert sum(count for _, count in dominant_topics) >= 45
    assert len({topic for topic, _ in dominant_topics}) > 2


def test_query_rebalances_languages(spark, sample_dir):
    result = run_raked_mixture(spark, sample_dir).toPandas()
    expected_tokens = result.n_tokens * result.probability
    assert expected_tokens.sum() == pytest.approx(result.n_tokens.sum() / 2, rel=0.03)
    is_english = result.lang == "en"
    assert expected_tokens[is_english].sum() < result.n_tokens[is_english].sum() / 2


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(describe_documents(documents(spark, []))).collect() == []
