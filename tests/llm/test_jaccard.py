import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rentmart.llm import jaccard, signature_tree
from rentmart.llm.jaccard import JaccardJoin
from rentmart.llm.queries import run_jaccard_components
from rentmart.llm.signature_tree import join_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
    split_words,
)

COLUMNS = ("n_shingles", "component_id")


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def compute_expected_pairs(sets, threshold):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    unions = ((a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps if n)
    return {(a, b) for a, b, overlap, union in unions if overlap >= threshold * union}


def compute_expected_components(texts, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in compute_expected_pairs(sets, threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return {doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets}


def generate_near_duplicate_texts():
    """Generate chain and star near-duplicate clusters of varied lengths, exact duplicates and boilerplate."""
    rng = random.Random(11)
    texts = EDGE_CASE_TEXTS * 2
    for length in (4, 9, 12, 20, 30, 47, 60, 100, 200, 400):
        chain = [generate_text(rng, length)]
        for _ in range(12):
            previous = chain[-1]
            chain.append(
                apply_random_edits(rng, previous, 1)
                if length > 40
                else f"{previous} {generate_text(rng, 1)}"
            )
        texts += chain + [chain[0].upper()]
    base_text = generate_text(rng, 150)
    footer = generate_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(120)]
    texts += [f"{generate_text(rng, rng.randrange(60))} {footer}" for _ in range(60)]
    long_text = generate_text(rng, 100_000)
    return texts + [long_text, apply_random_edits(rng, long_text, 300)]


@pytest.fixture
def n_pairs(monkeypatch):
    """Record the number of subtree pairs compared in each pass, populated as the join runs."""
    counts, original = [], jaccard._meetings

    def count_pairs_spy(texts, subtrees, pairs):
        counts.append(pairs.count())
        return original(texts, subtrees, pairs)

    monkeypatch.setattr(jaccard, "_meetings", count_pairs_spy)
    return counts


@pytest.mark.parametrize(
    "width, similarity, subtree", [(3, "0.9", 1 << 20), (5, "0.8", 20_000)]
)
def test_components_match_brute_force(spark, width, similarity, subtree):
    texts = generate_near_duplicate_texts()
    join = JaccardJoin(width, float(similarity), subtree)
    actual = collect_by_id(
        join.components(with_duplicate_and_null_ids(documents(spark, texts))), *COLUMNS
    )
    assert actual == compute_expected_components(
        dict(enumerate(texts)), width, Fraction(similarity)
    )


def assert_all_pairs_found(join, docs, texts):
    edges, members = join.links(docs)
    representative_ids = collect_by_id(members, "representative").values()
    sets = {
        doc_id: shingles(texts[doc_id], join.shingle_words)
        for (doc_id,) in representative_ids
    }
    actual = sorted((a, b) for a, b, _ in edges.collect())
    assert actual == sorted(
        compute_expected_pairs(sets, Fraction(str(join.similarity)))
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicate_texts()
    assert_all_pairs_found(JaccardJoin(3, 0.8, 20_000), documents(spark, texts), texts)


def test_pair_count_is_linear_for_large_near_duplicate_cluster(spark, n_pairs):
    rng = random.Random(18)
    text = generate_text(rng, 300)
    near_duplicates = documents(
        spark, [f"{apply_random_edits(rng, text, 1)} {n}" for n in range(2000)]
    )
    join_with_40_subtrees = JaccardJoin(subtree_shingles=50 * jaccard.MIN_LEAF_WEIGHT)
    assert set(
        collect_by_id(
            join_with_40_subtrees.components(near_duplicates), "component_id"
        ).values()
    ) == {(0,)}
    assert sum(n_pairs) == 40 + 39


def test_shared_template_does_not_cause_all_pairs_comparison(spark, n_pairs):
    # Any two pages have a similarity of 0.74, and every tenth has a near-duplicate with one extra word.
    template = " ".join(f"t{n}" for n in range(174))
    pages = [
        " ".join([template, *(f"p{page}w{n}" for n in range(30))])
        for page in range(2000)
    ]
    texts = pages + [f"{page} more" for page in pages[::10]]
    join_with_44_subtrees = JaccardJoin(subtree_shingles=50 * jaccard.MIN_LEAF_WEIGHT)
    actual = collect_by_id(
        join_with_44_subtrees.components(documents(spark, texts)), "component_id"
    )
    assert actual == {
        doc_id: (label,)
        for doc_id, label in enumerate([*range(2000), *range(0, 2000, 10)])
    }
    assert n_pairs[0] == 44 + 43
    assert n_pairs[1] <= 2 * 200


def test_splitting_large_groups_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD_SUBTREES", 0)
    texts = generate_near_duplicate_texts()[:-2]
    join = JaccardJoin(3, 0.8, 4 * jaccard.MIN_LEAF_WEIGHT)
    docs = documents(spark, texts)
    expected = compute_expected_components(dict(enumerate(texts)), 3, Fraction(4, 5))
    assert collect_by_id(join.components(docs), *COLUMNS) == expected
    assert_all_pairs_found(join, docs, texts)


def test_edges_connect_representatives_and_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j k".split()
    texts = [" ".join(letters[:n]) for n in (9, 10, 11, 8, 10)]
    edges, members = JaccardJoin(1, 0.9).links(documents(spark, texts))
    assert sorted(map(tuple, edges.collect())) == [(0, 1, 0.9), (1, 2, 10 / 11)]
    assert collect_by_id(members, "representative") == {
        0: (0,),
        1: (1,),
        2: (2,),
        3: (3,),
        4: (1,),
    }


@pytest.mark.parametrize("max_bits", [64, 1 << 15])
def test_traversal_is_exact_with_full_width_and_folded_bitmaps(max_bits):
    rng = random.Random(12)
    bases = [rng.sample(range(5000), rng.randint(5, 60)) for _ in range(25)]
    sets = {
        n: {t for t in rng.choice(bases) if rng.random() < 0.9} | {n % 7}
        for n in range(200)
    }
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in sets.values()]
    matches = np.concatenate(
        list(join_sets(arrays, None, Fraction(4, 5), max_bits)), axis=1
    ).T
    assert sorted((min(a, b), max(a, b)) for a, b, _ in matches) == sorted(
        compute_expected_pairs(sets, Fraction(4, 5))
    )
    assert all(overlap == len(sets[a] & sets[b]) for a, b, overlap in matches)


def test_traversal_prunes_at_internal_nodes(monkeypatch):
    pair_counts = []
    original_prune = signature_tree._prune

    def prune_spy(left, right, pairs, similarity):
        pair_counts.append(pairs.shape[1])
        return original_prune(left, right, pairs, similarity)

    monkeypatch.setattr(signature_tree, "_prune", prune_spy)
    duplicate_sets = [
        np.arange(50, dtype=np.uint64) + np.uint64(n % 500 * 100) for n in range(1000)
    ]
    assert (
        sum(len(a) for a, _, _ in join_sets(duplicate_sets, None, Fraction(4, 5)))
        == 500
    )
    assert sum(pair_counts) < 5 * len(duplicate_sets)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    actual = collect_by_id(run_jaccard_components(spark, sample_dir), *COLUMNS)
    assert actual == compute_expected_components(
        load_sample_texts(sample_dir), 3, Fraction(9, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []
