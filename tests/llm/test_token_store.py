import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentmart.llm import tokenizing
from rentmart.llm.grammar import compress
from rentmart.llm.queries import TOKENIZER_FILE, run_token_grammar
from rentmart.llm.texts import TextBlock
from rentmart.llm.token_store import TokenStore
from rentmart.llm.tokenizing import END_BYTE, BlockEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
)

FRAGMENTS = [
    *" \n\t\r,.!?';:×é中🙂  \u0085\x1c\x00sdA19",
    "'ll",
    " the",
    "<|endoftext|>",
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_block_encoder_matches_full_text_tokenization(name):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)]
    block = TextBlock.of(
        pa.record_batch({"text": [text.encode() + END_BYTE for text in texts]})
    )
    encoder = BlockEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), 0
    )
    expected = compute_expected_token_ids(texts, name)
    for _ in ("first sight", "remembered"):
        ids, counts = encoder.encode(block)
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, counts.cumsum()[:-1])
        ] == expected


@pytest.mark.parametrize("slot_bits", [2, 20])
def test_block_encoder_handles_cache_collisions_and_oversized_pieces(
    monkeypatch, slot_bits
):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", slot_bits)
    texts = [
        char * n + suffix
        for char in "a\x00é"
        for n in range(30)
        for suffix in ("", "b", "\x00")
    ]
    block = TextBlock.of(
        pa.record_batch({"text": [text.encode() + END_BYTE for text in texts]})
    )
    encoder = BlockEncoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"), 0)
    expected = sum(compute_expected_token_ids(texts), [])
    for _ in range(3):
        assert encoder.encode(block)[0].tolist() == expected
    cached_block = TextBlock.of(pa.record_batch({"text": [END_BYTE]}))
    assert encoder.encode(cached_block)[0].tolist() == [0]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40)),
        max_size=8,
    ),
    st.sampled_from([0, 1, 30, 70_000]),
    st.data(),
)
def test_grammar_decodes_arbitrary_ranges(runs, max_rules, data):
    ids = np.array(
        [symbol for pattern, repeats in runs for symbol in pattern * repeats], np.uint32
    )
    grammar = compress(ids, 4, max_rules)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert len(grammar.rules) <= max_rules
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_repetitive_ids():
    grammar = compress(np.tile(np.arange(32), 200), 32, 1000)
    assert len(grammar.sequence) + grammar.rules.size < 150
    assert grammar.lengths.max() >= 32 and grammar.rules.max() >= grammar.terminals


def test_sparsely_repeated_passage_compresses_to_one_symbol():
    rng = np.random.default_rng(5)
    passage = rng.permutation(400)
    parts = [
        part for _ in range(5) for part in (rng.integers(400, 40_000, 30_000), passage)
    ]
    ids = np.concatenate(parts)
    grammar = compress(ids, 40_000, 15_000)
    assert grammar.lengths.max() == len(passage)
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_grammar_supports_symbols_beyond_uint16():
    ids = np.tile(np.arange(20_000), 5)
    grammar = compress(ids, 50_000)
    assert len(grammar.sequence) == 5 and len(grammar.rules) == 19_999
    assert grammar.rules.itemsize == grammar.sequence.itemsize == 4
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_store_round_trip_and_random_access(spark, tmp_path):
    rng = random.Random(8)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randrange(300)) for _ in range(150)]
        + [generate_text(rng, 50_000)]
    )
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    ids = compute_expected_token_ids(texts)
    TokenStore.write(
        docs, f"{tmp_path}/store", get_tokenizer_path(), shard_text_bytes=8000
    )

    store = TokenStore(spark, f"{tmp_path}/store")
    offsets = np.cumsum([0, *map(len, ids)])
    assert collect_by_id(store.token_ids(), "ids") == {
        doc_id: (pack_token_ids(doc_tokens),) for doc_id, doc_tokens in enumerate(ids)
    }
    assert collect_by_id(store.token_ids(40, 43), "ids") == {
        doc_id: (pack_token_ids(ids[doc_id]),) for doc_id in range(40, 44)
    }
    doc_spans = collect_by_id(store.documents(), "start", "n_tokens")
    assert doc_spans == {
        doc_id: (offsets[doc_id], len(doc_tokens))
        for doc_id, doc_tokens in enumerate(ids)
    }
    shards = store.shards().collect()
    assert len(shards) > 10
    assert (
        sum(len(row.sequence + row.rules + row.lengths) for row in shards)
        < 1.5 * offsets[-1]
    )


def test_token_grammar_query_on_sample_data(spark, sample_dir):
    texts = dict(sorted(load_sample_texts(sample_dir).items()))
    ids = compute_expected_token_ids(texts.values())
    offsets = np.cumsum([0, *map(len, ids)])
    digests = [
        (start, len(doc_tokens), zlib.crc32(pack_token_ids(doc_tokens)))
        for start, doc_tokens in zip(offsets, ids)
    ]
    expected = dict(zip(texts, digests, strict=True))
    assert (
        collect_by_id(
            run_token_grammar(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_empty_table(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), f"{tmp_path}/store", get_tokenizer_path()
    )
    assert store.documents().collect() == store.token_ids().collect() == []
