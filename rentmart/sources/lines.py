"""Parallel line-based reading of large CSV files, with support for multiline quoted fields.

A task that starts mid-file can't know whether it is inside a quoted field. However, each line's
state transition can be derived from the line alone: it preserves the quote state, toggles it, or
resets it to a fixed value. Transitions compose over a task's block of lines, so the state is
propagated from block to block, and from line to line only within each block.

Whether a quote is eventually closed is also independent of the state: it depends only on the next
line with an unescaped quote. The records therefore exactly match those that ``RECORD`` finds in
the full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from rentmart.functions.parsing import (
    FIELD_END,
    MAX_QUOTED_LINE_BREAKS,
    QUOTED_TEXT,
    UNFINISHED_RECORD,
)
from rentmart.operators.ranking import with_running_total
from rentmart.sources.landing import escape_glob
from rentmart.sources.workspace import checkpoint


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files as one (path, modified_at, bytes, place, record) row per line.

    ``place`` is a (block, line) sort key that orders a file's lines across tasks.
    """
    lines = spark.read.text(list(map(escape_glob, paths)), lineSep="\n")
    position = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line)"
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_size AS bytes",
        f"{position} AS place",
        "value AS record",
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Append each line that starts inside a quoted field to the previous line."""
    flagged = _with_quote_state(lines).withColumn("starts_record", 1 - col("in_quotes"))
    with_totals = with_running_total(
        flagged, ["path"], "place", "starts_record", col("block")
    )
    record_number = (col("total_before") + col("starts_record")).alias("number")
    sorted_lines = sort_array(collect_list(struct("place", "record")))
    return checkpoint(
        with_totals.groupBy("path", "modified_at", "bytes", record_number)
        .agg(
            F.min("place").alias("place"),
            array_join(sorted_lines["record"], "\n").alias("record"),
        )
        .drop("number")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``in_quotes``: 1 if the line starts inside a quoted field, else 0."""
    open_if_unquoted = col("may_go_on") & col("record").rlike(UNFINISHED_RECORD)
    open_if_quoted = col("may_go_on") & concat(lit('"'), "record").rlike(
        UNFINISHED_RECORD
    )
    flags = {
        "flips": open_if_unquoted.cast("int"),
        "settles": open_if_unquoted == open_if_quoted,
    }
    line_transitions = _with_quote_lookahead(lines).withColumns(flags)
    line_states = checkpoint(
        _propagate_state(line_transitions, ["path", "block"], "place")
    )
    blocks = line_states.groupBy("path", "block").agg(
        expr("max_by((if(settles, 0, state) + flips) % 2, place.line) AS flips"),
        bool_or("settles").alias("settles"),
    )
    block_states = _propagate_state(blocks, ["path"], "block").selectExpr(
        "path", "block", "state AS entry"
    )
    return line_states.join(block_states, ["path", "block"]).withColumn(
        "in_quotes", expr("(if(is_settled, 0, entry) + state) % 2")
    )


def _with_quote_lookahead(lines: DataFrame) -> DataFrame:
    """Add ``block`` and ``may_go_on``, which is true if a quote left open would later be closed."""
    block_window = Window.partitionBy("path", "block").orderBy(desc("place"))
    file_window = Window.partitionBy("path").orderBy(desc("block"))

    def aggregate_later_rows(agg_expr: Column, desc_window: WindowSpec) -> Column:
        return agg_expr.over(desc_window.rowsBetween(Window.unboundedPreceding, -1))

    def build_quote_struct(reverse_index: Column, is_closing: Column) -> Column:
        quote_struct = struct(
            reverse_index.alias("from_end"), is_closing.alias("closes")
        )
        return when(reverse_index.isNotNull(), quote_struct)

    def to_file_position(name: str) -> Column:
        return build_quote_struct(
            col(f"{name}.from_end") + col("later_lines"), col(f"{name}.closes")
        )

    # Lines are numbered in reverse, so the next unescaped quote is the max over the later lines.
    has_quote = col("record").rlike(rf'\A{QUOTED_TEXT}"')
    is_closing = col("record").rlike(rf"\A{QUOTED_TEXT}{FIELD_END}")
    numbered = checkpoint(
        lines.withColumn("block", col("place.block"))
        .withColumn("from_end", row_number().over(block_window).cast("long"))
        .withColumn(
            "quote", build_quote_struct(when(has_quote, col("from_end")), is_closing)
        )
        .withColumn("next_quote", aggregate_later_rows(F.max("quote"), block_window))
    )
    blocks = (
        numbered.groupBy("path", "block")
        .agg(count("*").alias("lines"), F.max("quote").alias("quote"))
        .withColumn(
            "later_lines",
            coalesce(aggregate_later_rows(F.sum("lines"), file_window), lit(0)),
        )
        .withColumn(
            "later_quote",
            aggregate_later_rows(F.max(to_file_position("quote")), file_window),
        )
        .drop("lines", "quote")
    )
    next_quote = coalesce(to_file_position("next_quote"), "later_quote")
    line_breaks = col("from_end") + col("later_lines") - next_quote["from_end"]
    can_continue = coalesce(
        next_quote["closes"] & (line_breaks <= MAX_QUOTED_LINE_BREAKS), lit(False)
    )
    joined = numbered.join(blocks, ["path", "block"])
    return joined.select(*lines.columns, "block", can_continue.alias("may_go_on"))


def _propagate_state(
    transitions: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add the ``state`` before each row (initially 0) and ``is_settled`` (true after any reset).

    A row with ``settles`` set resets the state to 0. ``flips`` is then added to it, modulo 2.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        transitions.withColumn("flipped", coalesce(F.sum("flips").over(window), lit(0)))
        .withColumn(
            "at_reset", F.max(when(col("settles"), col("flipped"))).over(window)
        )
        .withColumn("state", expr("(flipped - coalesce(at_reset, 0)) % 2"))
        .withColumn("is_settled", isnotnull("at_reset"))
    )
