"""Format conversations with typed content parts for training, using only Spark SQL.

A turn consists of ``<s>[role]``, a newline, its parts in order, and ``</s>``. A visitor renders
each part by type. Text is escaped so that content cannot inject special tokens. Images, audio and
documents are replaced with placeholders such as ``<|image|>``, each recorded with its URI and the
number of tokens the model will expand it to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from rentmart.operators.joins import broadcast_if_small, join_null_safe
from rentmart.sources.workspace import checkpoint

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
TURN_START = "<s>["
ROLE_END = "]\n"
TURN_END = "</s>"
TURN_PATTERN = r"<s>\[([^\]]*)\]\n((?s:.*?))</s>"
# Escapes for characters used in special tokens. The ampersand is first to avoid double escaping.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), ("]", "&#93;"))
TURNS_PER_CHUNK = 128


def escape(text: Column) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), ESCAPES, text)


def unescape(text: Column) -> Column:
    inverse_escapes = [pair[::-1] for pair in reversed(ESCAPES)]
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), inverse_escapes, text
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts. Override a ``visit_`` method to support another model.

    An attachment of unknown size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 800

    def visit(self, part: Column) -> Column:
        """Return a part's ``text`` and, for attachments, its ``kind``, ``uri`` and ``n_tokens``.

        A null type defaults to text. An unknown type becomes a placeholder that keeps its URI.
        """
        handlers: dict[str, Callable[[Column], Column]] = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        kind = coalesce(part["type"], lit("text"))
        cases = [
            when(kind == name, handler(part)) for name, handler in handlers.items()
        ]
        return coalesce(*cases, self.attachment("unknown", part, lit(1)))

    def visit_text(self, part: Column) -> Column:
        null_string = lit(None).cast("string")
        text = escape(coalesce(part["text"], lit("")))
        return _build_fragment(text, kind=null_string, uri=null_string, n_tokens=lit(0))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self.attachment("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, _ceil_units(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        return _build_fragment(lit(f"<|{kind}|>"), lit(kind), part["uri"], n_tokens)


def wrap_text_turns(conversations: DataFrame) -> DataFrame:
    """Convert plain-text turns (conv_id, turn, role, text) to turns with a single text part."""
    null_fields = [lit(None)] * 5
    part = struct(lit("text"), col("text"), *null_fields).cast(PART_SCHEMA)
    return conversations.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, parts), where ``parts`` is an array of ``PART_SCHEMA``.

    Returns conv_id, first_turn, n_turns, ``text``, ``loss_spans``, ``attachments``, their total
    ``attachment_tokens``, and ``is_whole``, which is true if the row holds the full conversation.
    Loss spans cover the text parts of ``trained_role``. Offsets are zero-based and measured in code
    points, with exclusive ends.

    Conversations are chunked into one row per ``turns_per_piece`` turn numbers, so no conversation
    has to fit in a single task. A chunk with over twice that many rows is split into one chunk per
    row. Chunk order is defined by ``first_turn`` and then text, with null turns last; turns within
    a chunk follow the same order. Duplicate rows are kept as repeated turns. A null role, text or
    parts array is treated as empty, rows with a null ``conv_id`` form one conversation, and extra
    columns are ignored.
    """
    header = concat(lit(TURN_START), escape(coalesce("role", lit(""))), lit(ROLE_END))
    rendered = turns.select(
        "conv_id",
        "turn",
        floor(col("turn") / turns_per_piece).alias("piece"),
        header.alias("header"),
        col("role").eqNullSafe(trained_role).alias("trained"),
        coalesce(transform("parts", visitor.visit), array()).alias("parts"),
    )
    keys = ["conv_id", "piece"]
    chunks = broadcast_if_small(
        checkpoint(_split_into_chunks(rendered, 2 * turns_per_piece))
    )
    flagged = join_null_safe(rendered, chunks, keys, "left").withColumn(
        "is_whole", isnull("crowded")
    )

    turn = struct("turn", "header", "parts", "trained")
    grouped_chunks = (
        flagged.filter("crowded IS NOT TRUE")
        .groupBy(*keys, "is_whole")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    single_turn_chunks = flagged.filter("crowded").select(
        *keys, "is_whole", array(turn)
    )
    return _compute_fragment_offsets(grouped_chunks.union(single_turn_chunks))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's role and unescaped text, keeping placeholders."""
    roles, bodies = (
        regexp_extract_all(text, lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        bodies,
        lambda role, body: struct(
            unescape(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the text of all loss spans in order, without separators, and unescape it."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(array_join(span_texts, ""))


def _split_into_chunks(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return the chunks of split conversations; ``crowded`` flags those over ``max_turns`` rows."""
    chunks = turns.groupBy("conv_id", "piece").agg(
        (count("*") > max_turns).alias("crowded")
    )
    needs_split = (count("*") > 1) | bool_or("crowded")
    split_conversations = (
        chunks.groupBy("conv_id").agg(needs_split.alias("is_cut")).filter("is_cut")
    )
    return join_null_safe(chunks, split_conversations, ["conv_id"], "left_semi")


def _compute_fragment_offsets(chunks: DataFrame) -> DataFrame:
    """Flatten each chunk's turns into fragments and compute their offsets."""

    def build_marker(text: Column) -> Column:
        null_string = lit(None).cast("string")
        fragment = _build_fragment(
            text, kind=null_string, uri=null_string, n_tokens=lit(0)
        )
        return array(fragment.withField("in_loss", lit(False)))

    def turn_to_fragments(turn: Column) -> Column:
        parts = transform(
            turn["parts"],
            lambda part: part.withField(
                "in_loss", turn["trained"] & part["kind"].isNull()
            ),
        )
        return concat(build_marker(turn["header"]), parts, build_marker(lit(TURN_END)))

    def append_offset(offsets: Column, fragment: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + length(fragment["text"]))

    def fragment_to_span(fragment: Column, index: Column) -> Column:
        start, end = (get("bounds", index + step) for step in (0, 1))
        return (
            fragment.dropFields("text").withField("start", start).withField("end", end)
        )

    def select_spans(predicate: Callable[[Column], Column], *fields: str) -> Column:
        spans = F.filter("places", predicate)
        return transform(
            spans, lambda span: struct(*[span[f].alias(f) for f in fields])
        )

    flattened = chunks.select(
        "conv_id",
        col("turns")[0]["turn"].alias("first_turn"),
        F.size("turns").cast("long").alias("n_turns"),
        flatten(transform("turns", turn_to_fragments)).alias("fragments"),
        "is_whole",
    )
    with_offsets = flattened.withColumn(
        "bounds",
        aggregate("fragments", array(lit(0)).cast("array<int>"), append_offset),
    ).withColumn("places", transform("fragments", fragment_to_span))
    return with_offsets.select(
        "conv_id",
        "first_turn",
        "n_turns",
        array_join("fragments.text", "").alias("text"),
        select_spans(lambda span: span["in_loss"], "start", "end").alias("loss_spans"),
        select_spans(
            lambda span: span["kind"].isNotNull(), "start", "kind", "uri", "n_tokens"
        ).alias("attachments"),
        aggregate("places.n_tokens", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "attachment_tokens"
        ),
        "is_whole",
    )


def _build_fragment(
    text: Column, kind: Column, uri: Column, n_tokens: Column
) -> Column:
    token_count = n_tokens.cast("long").alias("n_tokens")
    return struct(text.alias("text"), kind.alias("kind"), uri.alias("uri"), token_count)


def _ceil_units(size: Column) -> Column:
    """Round a size up to whole units (minimum 1). Return 1 if it is null or overflows an int."""
    return greatest(ceil(size).try_cast("int"), lit(1)).cast("long")
