"""Deduplication and grouping of rows that share a key.

Keys are reduced with aggregates or per-group limits: each task combines its own rows before the
shuffle, so a hot key sends only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rentmart.operators.joins import join_null_safe
from rentmart.operators.ranking import top_per_group


def get_latest_per_key(df: DataFrame, keys: Sequence[str], as_of: str) -> DataFrame:
    """Return the row with the greatest ``as_of`` for each key.

    Ties are broken by the remaining columns in descending order, nulls last, so the result doesn't
    depend on input order.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, as_of)]
    latest_first = [desc(column) for column in (as_of, *tiebreakers)]
    return top_per_group(df, keys, latest_first, 1, rank="_recency").drop("_recency")


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    same_row_columns: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Merge duplicates into one row per key.

    The ``same_row_columns`` are taken together from the row that sorts first by them, so they never
    mix values from different rows. Every other column is computed by an aggregate in ``aggs``.
    """
    merged = df.groupBy(*keys).agg(
        F.min(struct(*same_row_columns)).alias("chosen"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    return merged.select(*keys, "chosen.*", *aggs)


def group_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its ``record_count`` and a sorted array of its ``records``.

    Each group is collected into a single array. Prefer ``group_records_in_parts`` if groups may be
    split across rows.
    """
    record = struct(*[column for column in df.columns if column not in keys])
    return df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        sort_array(collect_list(record)).alias("records"),
    )


def group_records_in_parts(
    df: DataFrame, keys: Sequence[str], part_size: int
) -> DataFrame:
    """Like ``group_records``, but split large groups into parts of about ``part_size`` records.

    Each row has a 1-based ``part``, the key's number of ``parts`` and the key's total
    ``record_count``. Records are assigned to parts by hash, and empty parts are omitted.
    """
    key_counts = df.groupBy(*keys).agg(count("*").alias("total"))
    hot_keys = key_counts.filter(col("total") > part_size)
    num_parts = coalesce(ceil(col("total") / part_size), lit(1))
    record = struct(*[column for column in df.columns if column not in keys])
    return (
        join_null_safe(df, hot_keys, keys, "left")
        .withColumns(
            {"part": pmod(xxhash64(*df.columns), num_parts) + 1, "parts": num_parts}
        )
        .groupBy(*keys, "part", "parts")
        .agg(
            coalesce(F.max("total"), count("*")).alias("record_count"),
            sort_array(collect_list(record)).alias("records"),
        )
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without a shuffle. Duplicates across batches remain.

    A streaming ``distinct`` does no partial aggregation before its shuffle, so all copies of a row
    would go to one task. Running this first limits that skew to one copy per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
