"""Tests for chat formatting. All conversations and attachments in this file are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import lit

from rentmart.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    wrap_text_turns,
)
from rentmart.llm.queries import verify_chat_round_trip
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import get_physical_plan

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
FRAGMENTS = (
    "<s> </s> [INST] [/INST] <|image|> & &amp; &lt; &#91; [ ] \n %s $1 \\ 🙂 a".split(
        " "
    )
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0)
    ):
        conversations[conv_id].append((role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def collect_digests(result):
    return collect_by_id(
        result, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", key="conv_id"
    )


def test_attachments_render_as_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "é<"},
        {"type": "image", "uri": "cat.png", "width": 513, "height": 512},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.1},
    ]
    attachment_parts = [{"type": "document", "uri": "vet.pdf"}, {"type": "map"}]
    assistant_parts = [{"text": "A"}, *attachment_parts, {"text": "B"}]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, None, None),
    ]
    result = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    (row,) = result.collect()
    assert row.text == (
        "<s>[user]\né&lt;<|image|><|audio|></s>"
        "<s>[assistant]\nA<|document|><|unknown|>B</s><s>[]\n</s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["A", "B"]
    assert [tuple(attachment)[1:] for attachment in row.attachments] == [
        ("image", "cat.png", 512),
        ("audio", "purr.wav", 75),
        ("document", "vet.pdf", 800),
        ("unknown", None, 1),
    ]
    assert all(row.text.startswith(f"<|{a.kind}|>", a.start) for a in row.attachments)
    assert row.attachment_tokens == 1388
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Pandas", "Arrow")
    )


def test_supports_custom_part_visitor(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return self.attachment("picture", part, lit(9))

    turns = spark.createDataFrame(
        [(1, 0, "user", [{"type": "image"}, None])], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns, FixedImageTokensVisitor()).collect()
    assert (row.text, row.attachment_tokens) == ("<s>[user]\n<|picture|></s>", 9)


def test_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(16)
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(FRAGMENTS, k=6)) for _ in range(500)]
        + ["<" * 300_000]
    )
    roles = ["user", "assistant", "assistant", None, "odd]\nrole"]
    rows = [
        (rng.choice([1, 1, 2, None]), turn - 5, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    rows += [rows[20], (2, None, "assistant", "last")]
    rng.shuffle(rows)
    result = verify_chat_round_trip(
        with_conflicting_columns(spark.createDataFrame(rows, CONVERSATIONS_SCHEMA))
    )
    assert collect_digests(result) == compute_expected_digests(rows)


def test_long_conversations_and_tied_turns_split_into_bounded_chunks(spark):
    rows = [(1, turn, "user", "x") for turn in range(40)] + [(2, 0, "user", "x")] * 40
    rows += [(3, 0, "user", "b"), (3, 0, "user", "a")]
    turns = wrap_text_turns(spark.createDataFrame(rows, CONVERSATIONS_SCHEMA))
    chunks = format_conversations(turns, turns_per_piece=8).collect()
    sizes = sorted((row.conv_id, row.n_turns) for row in chunks)
    assert sizes == [(1, 8)] * 5 + [(2, 1)] * 40 + [(3, 2)]
    assert [row.conv_id for row in chunks if row.is_whole] == [3]
    assert [row.text for row in chunks if row.conv_id == 3] == [
        "<s>[user]\na</s><s>[user]\nb</s>"
    ]


def test_round_trip_on_sample_data_and_empty_input(spark, sample_dir):
    conversations = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert collect_digests(
        verify_chat_round_trip(conversations)
    ) == compute_expected_digests(conversations.collect())
    assert verify_chat_round_trip(conversations.limit(0)).collect() == []
