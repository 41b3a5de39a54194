"""The insults in this file are made up for the tests, and misspelled on purpose."""

import random

import numpy as np
import pytest

from rentmart.llm.levenshtein import NO_TERM, LexiconTrie, allowed_edits
from rentmart.llm.queries import run_lexicon_toxicity
from rentmart.llm.texts import lengths_to_offsets
from rentmart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_duplicate_and_null_ids,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"nitwit": 0.95, "Blockhead": 0.9, "oaf": 0.9}, ordinary=frozenset({"nitwick"})
)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        prev_row, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def test_trie_search_matches_brute_force():
    rng = random.Random(9)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(1500)]
    terms = list(dict.fromkeys(words[:80]))
    code_points = np.array([ord(char) for word in words for char in word], np.uint16)
    term_ids, edits = LexiconTrie(terms).nearest(
        code_points, lengths_to_offsets(list(map(len, words)))
    )
    for word, term_id, n_edits in zip(words, term_ids, edits, strict=True):
        distances = [(distance(word, t), index) for index, t in enumerate(terms)]
        candidates = [
            (d, index) for d, index in distances if d <= allowed_edits(terms[index])
        ]
        assert (
            (n_edits, term_id) == min(candidates) if candidates else term_id == NO_TERM
        )
    assert set(edits[term_ids != NO_TERM]) == {0, 1, 2}


def test_flags_misspellings_but_not_quotations(spark):
    cases = {
        "Ça va, 🙂 NITWIT!": ("plain", True),
        "such a nitwiit": ("plain", True),
        "n1tw17": ("plain", True),
        "what a blokhed": ("plain", True),
        "She said you are a nitwit": ("addressed", True),
        '"Fine", nitwit, "go"': ("plain", True),
        'an open " mark, nitwit': ("plain", True),
        '"': (None, False),
        "The sign read “go home, you nitwit, oaf, blockhead!” in red": (
            "quoted",
            False,
        ),
        "He called the mayor nitwit": ("reported", False),
        "nitwick oak loaf outwit": (None, False),
    }
    results = collect_by_id(
        score_toxicity(documents(spark, list(cases)), LEXICON), "score", "hits"
    )
    ordered_results = map(results.get, range(len(cases)))
    predictions = [
        (hits[0].context if hits else None, score >= 0.7)
        for score, hits in ordered_results
    ]
    assert predictions == list(cases.values())
    assert list(map(tuple, results[0][1])) == [("nitwit", 9, 15, 0, "plain")]
    assert results[4][0] > results[0][0] > results[1][0]


def test_detects_first_letter_misspellings(spark):
    texts = ["mitwit", "knitwit", "#itwit", "plockhed"]
    results = collect_by_id(score_toxicity(documents(spark, texts), LEXICON), "hits")
    hits = [
        (hit.term, hit.edits)
        for doc_id in range(len(texts))
        for hit in results[doc_id][0]
    ]
    assert hits == [("nitwit", 1)] * 3 + [("Blockhead", 2)]


def test_scores_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 400_000) + " nitwit"]
    result = score_toxicity(
        with_duplicate_and_null_ids(documents(spark, texts)), LEXICON
    ).collect()
    assert (
        sorted(round(row.score, 2) for row in result)
        == [0] * (4 * len(texts) - 3) + [0.95] * 3
    )


def test_learns_toxic_terms_and_ignores_incidental_words(spark):
    rng = random.Random(10)
    clean = [
        generate_text(rng, 60) + " grumbo" * (n % 9 == 0) for n in range(400)
    ] + EDGE_CASE_TEXTS
    toxic = [
        f"{generate_text(rng, 60)} {rng.choice(['grumbol', 'snarfle'])}"
        for _ in range(40)
    ]
    toxic += ["a much copied remark about a lighthouse, snarfle"] * 15
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    labels += [(None, 1), (0, None), (1, 0), (10**9, 1)]
    lexicon = learn_lexicon(
        documents(spark, clean + toxic), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert set(lexicon.strengths) == {"grumbol", "snarfle"}
    assert lexicon.ordinary == {"grumbo"}


def learn_lexicon_from_texts(spark, clean, toxic, **options):
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    docs = documents(spark, clean + toxic)
    return learn_lexicon(docs, spark.createDataFrame(labels, LABELS_SCHEMA), **options)


def test_benign_near_matches_do_not_downweight_misspellings_of_other_terms(spark):
    clean = ["fine"] * 400 + [f"grumbo{letter}" for letter in "abcdefghijkmnopqrstu"]
    lexicon = learn_lexicon_from_texts(
        spark, clean, ["grumbol", "snarfle"] * 40 + ["snarfl"]
    )
    results = collect_by_id(
        score_toxicity(documents(spark, ["snarfly", "grumboz"]), lexicon), "score"
    )
    assert results[0][0] >= 0.7 and results[1][0] < 0.2


def test_learns_term_that_always_cooccurs_with_stronger_terms(spark):
    phrases = ["grumbol snarfle plonkish", "wazzle drubbin flimsock"]
    lexicon = learn_lexicon_from_texts(
        spark,
        ["fine"] * 400,
        phrases * 30 + [f"{phrase} twerble" for phrase in phrases] * 8,
    )
    assert "twerble" in lexicon.strengths


def test_allowlists_all_benign_near_matches(spark):
    near_matches = [f"grumbo{letter}" for letter in "abcde"]
    lexicon = learn_lexicon_from_texts(
        spark, near_matches * 40, ["grumbol"] * 20, max_terms=2
    )
    assert lexicon.ordinary == set(near_matches)


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result = run_lexicon_toxicity(spark, data_dir).where("held_out").drop("hits")
    rows = result.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert rows.toxic[rows.predicted == 1].mean() > 0.9
    assert (rows.toxic == rows.predicted).mean() > 0.95


def test_without_labels_or_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    scores = score_toxicity(docs, learn_lexicon(docs, empty_labels)).collect()
    assert [row.score for row in scores] == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []
    assert len(score_toxicity(documents(spark, [None]), LEXICON).collect()) == 1
    with pytest.raises(ValueError, match="one word"):
        score_toxicity(docs, Lexicon({"two words": 0.9}))
