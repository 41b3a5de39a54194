import hashlib
import random
import re

from rentmart.llm.decontamination import find_contamination
from rentmart.llm.phrase_index import PhraseIndex
from rentmart.llm.queries import run_benchmark_contamination
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def compute_expected_report(texts, items):
    ngram_index = {}
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    report = {}
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in texts.items()):
        hit_positions, matched_ids = set(), set()
        for start, n in (
            (start, n) for n in lengths for start in range(len(words) - n + 1)
        ):
            if item_ids := ngram_index.get(tuple(words[start : start + n])):
                hit_positions.update(range(start, start + n))
                matched_ids |= item_ids
        report[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
            bool(hit_positions),
        )
    return report


def test_report_matches_sliding_window_reference(spark):
    rng = random.Random(15)
    items = [
        (item_id, generate_text(rng, rng.randrange(5, 30), vocabulary=12))
        for item_id in range(5, 25)
    ]
    items += [items[0], (99, items[1][1]), (None, "One, two!"), (30, None), (31, "?!")]
    items += [(32, "ÄÖ"), (33, "echo " * 12), (34, "never seen"), (35, "e_f")]
    texts = EDGE_CASE_TEXTS + ["äö", generate_text(rng, 100_000) + " " + items[2][1]]
    for _ in range(80):
        words = rng.choice(items[:20])[1].split()
        excerpt = rng.choice([" ", "-", ",\n"]).join(
            words[rng.randrange(4) : rng.randrange(8, 30)]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(90), 12)} {excerpt.title()} {generate_text(rng, 3, 12)}"
        )
    benchmark = with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA))
    result = find_contamination(
        with_duplicate_and_null_ids(documents(spark, texts)), benchmark
    )
    actual = collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == compute_expected_report(dict(enumerate(texts)), items)
    assert 20 < sum(row[3] for row in actual.values()) < len(texts) - 20


def test_proximity_search_returns_match_distance(spark, tmp_path):
    texts = [
        "the red fox ran",
        "the red old fox ran",
        "red the fox ran",
        "the red a b c fox ran",
    ]
    texts += ["the red ran " * 3, "pad " * 59 + "the red fox x y ran"]
    index = PhraseIndex.write(documents(spark, texts), f"{tmp_path}/index")
    phrase = spark.createDataFrame(
        [(7, terms(texts[0]))], "phrase_id long, words array<string>"
    )
    matches = collect_by_id(index.search(phrase, slack=2), "start", "distance")
    assert matches == {0: (0, 0), 1: (1, 1), 2: (0, 1), 5: (59, 2)}


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    items = load_sample_texts(sample_dir, "benchmark", "item_id").items()
    report = compute_expected_report(load_sample_texts(sample_dir), items)
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, ids, contaminated) in report.items()
    }
    result = run_benchmark_contamination(spark, sample_dir)
    assert (
        collect_by_id(
            result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = spark.createDataFrame([], BENCHMARK_SCHEMA)
    report = find_contamination(documents(spark, ["a b"]), empty_benchmark)
    assert list(map(tuple, report.collect())) == [(0, 2, 0, [], [], False)]
    single_item_benchmark = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert (
        find_contamination(documents(spark, []), single_item_benchmark).collect() == []
    )
