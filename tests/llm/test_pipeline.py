import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_duplicate_and_null_ids,
)
from tests.llm.test_token_store import compute_expected_token_ids


def write_corpus(spark, data_dir, docs, benchmark_text):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda spark: f"{tmp_path}/stages"
    )
    return f"{tmp_path}/stages"


def test_each_stage_drops_expected_documents(spark, tmp_path, stage_folder):
    rng = random.Random(17)
    clean_texts = [generate_text(rng, 200) for _ in range(120)]
    benchmark_text = generate_text(rng, 20)
    texts = clean_texts + [
        f"{generate_text(rng, 80)} {benchmark_text}",
        clean_texts[3],
        apply_random_edits(rng, clean_texts[4], 2),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, benchmark_text)
    )

    stage_dfs = [
        spark.read.parquet(f"{stage_folder}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    *filtered_ids, sampled_ids, stored_ids = (
        sorted(collect_by_id(df)) for df in stage_dfs
    )
    assert filtered_ids == [list(range(n)) for n in (123, 121, 120)]
    assert (
        40 < len(sampled_ids) < 80
        and set(sampled_ids) < set(filtered_ids[-1])
        and stored_ids == sampled_ids
    )
    token_counts = [
        (len(ids),)
        for ids in compute_expected_token_ids([texts[doc_id] for doc_id in sampled_ids])
    ]
    assert collect_by_id(result, "n_tokens") == dict(
        zip(sampled_ids, token_counts, strict=True)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents(spark, []), None)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
