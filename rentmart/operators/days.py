"""Aggregations by key and date that avoid shuffling one row per day.

Calendar rows are nearly unique per key and date, so a plain ``groupBy`` gains nothing from map-side
aggregation. Since a listing's dates are mostly consecutive, these operators pack each block of
consecutive days into one row, either as a bitmask or as one column per day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    date_from_unix_date,
    date_sub,
    explode_outer,
    expr,
    get,
    isnotnull,
    lit,
)

from rentmart.concurrency import get_shuffle_partitions
from rentmart.operators.duplicates import get_latest_per_key

DAYS_PER_ROW = 16
ROWS_PACKED_AT_ONCE = 500_000
ROWS_SORTED_PER_TASK = 1_000_000


def day_block(date_col: str) -> Column:
    """Return the index of the 64-day block containing the date."""
    return expr(f"shiftright(unix_date({date_col}), 6) AS day_block")


def day_mask(date_col: str) -> Column:
    """Aggregate at most 64 consecutive days into a bigint bitmask, one bit per distinct date."""
    return expr(f"bit_or(shiftleft(1L, unix_date({date_col}) & 63))")


def deduplicate_days(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return the same rows as ``df.distinct()``, in runs of ascending dates that compress well."""
    other_cols = [column for column in df.columns if column != date_col]
    blocks = df.groupBy(*other_cols, day_block(date_col)).agg(
        day_mask(date_col).alias("mask"),
        expr(
            f"sequence(min(unix_date({date_col})), max(unix_date({date_col}))) AS days"
        ),
    )
    # Repartition explicitly, or Spark would size partitions by their bytes before the explode.
    return (
        blocks.repartition(
            get_shuffle_partitions(df.sparkSession), "day_block", *other_cols
        )
        .withColumn("day", explode_outer("days"))
        .filter("day IS NULL OR getbit(mask, day & 63) = 1")
        .withColumn(date_col, date_from_unix_date("day"))
        .select(*df.columns)
    )


def count_distinct_days(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Count distinct dates, grouped by the other columns and by 64-day block.

    Summing ``days`` across a group's blocks gives its row count in ``df.distinct()``.
    """
    other_cols = [column for column in df.columns if column != date_col]
    # Null dates form their own block with a null mask, which counts as one day.
    day_count = coalesce(bit_count(day_mask(date_col)), lit(1)).alias("days")
    return df.groupBy(*other_cols, day_block(date_col)).agg(day_count).drop("day_block")


def get_latest_per_day(df: DataFrame, keys: Sequence[str], as_of: str) -> DataFrame:
    """Apply ``get_latest_per_key`` to flat rows by keys and ``date``, shuffling 64-day blocks.

    Counts the rows first, so that each unpacked partition is small enough to sort in memory.
    """
    block_keys = [*keys, "day_block"]
    daily_cols = [
        "date",
        as_of,
        *[c for c in df.columns if c not in (*keys, "date", as_of)],
    ]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, df.count() // ROWS_SORTED_PER_TASK + 1)
    unpacked = (
        _pack_latest(
            df.select(*keys, day_block("date"), *daily_cols), block_keys, daily_cols
        )
        .repartition(n_partitions, *block_keys)
        .selectExpr("*", "posexplode(date) AS (_place, _date)")
        .select(
            *block_keys, *[get(column, "_place").alias(column) for column in daily_cols]
        )
    )
    # Including the block in the keys lets Spark reuse the partitioning and avoid another shuffle.
    return get_latest_per_key(unpacked, [*block_keys, "date"], as_of).select(
        *df.columns
    )


def pack_daily_max(
    df: DataFrame, keys: Sequence[str], value: str, *aggs: Column
) -> DataFrame:
    """Compute the maximum ``value`` per key and ``date``. Values and dates must be non-null.

    Returns packed rows (*keys, first_day, value), where the value is an array indexed by day offset
    from ``first_day``, with null for days without rows. Any ``aggs`` are appended as extra columns.
    """
    return (
        df.selectExpr("*", f"pmod(unix_date(date), {DAYS_PER_ROW}) AS place")
        .groupBy(*keys, date_sub("date", "place").alias("first_day"))
        .agg(
            _build_daily_array(
                lambda offset: f"max(if(place = {offset}, {value}, NULL))"
            ).alias(value),
            *aggs,
        )
    )


def merge_packed(
    packed: DataFrame, keys: Sequence[str], value: str, as_of: str
) -> DataFrame:
    """Merge packed rows per key, keeping each day's latest non-null value by ``as_of``."""

    def build_latest_sql(offset: int) -> str:
        return (
            f"max_by({value}[{offset}], if({value}[{offset}] IS NULL, NULL, {as_of}))"
        )

    return packed.groupBy(*keys, "first_day").agg(
        _build_daily_array(build_latest_sql).alias(value)
    )


def lag_packed(keys: Sequence[str], value: str, as_of: str) -> Column:
    """Return each day's previous non-null value per key in packed rows, ordered by ``as_of``."""
    window_spec = f"""PARTITION BY {", ".join(keys)}, first_day ORDER BY {as_of}
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return _build_daily_array(
        lambda offset: f"last({value}[{offset}], true) OVER ({window_spec})"
    )


def unpack_days(packed: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Explode packed rows into one (*keys, date, value) row per day with a non-null value."""
    return (
        packed.selectExpr(
            *keys, "first_day", f"posexplode_outer({value}) AS (place, {value})"
        )
        .filter(isnotnull(value))
        .selectExpr(*keys, "date_add(first_day, place) AS date", value)
    )


def _pack_latest(
    df: DataFrame, keys: Sequence[str], daily_cols: Sequence[str]
) -> DataFrame:
    """Group each chunk of rows by ``keys`` and pack ``daily_cols`` into arrays, without a shuffle.

    Each chunk keeps only the greatest row per key and date, so hot keys shuffle few rows later.
    Uses Arrow because Spark's ``collect_list`` would first sort the entire partition.
    """

    def pack_chunk(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table, sort_cols = pa.Table.from_batches(batches).combine_chunks(), []
        for col in table.columns:
            # Match Spark, which sorts NaN above every number; Arrow would sort it next to null.
            sort_cols += (
                [col.is_nan(), col] if pa.types.is_floating(col.type) else [col]
            )
        sort_keys = pa.table(sort_cols, names=[str(n) for n in range(len(sort_cols))])
        indexed = sort_keys.append_column("row", [np.arange(len(table))])
        indices = indexed.sort_by(
            [(name, "descending") for name in sort_keys.column_names]
        )["row"]
        ordered = (
            table.select([*keys, "date"]).take(indices).append_column("_row", indices)
        )
        latest = ordered.group_by([*keys, "date"], use_threads=False).aggregate(
            [("_row", "first")]
        )
        blocks = table.take(latest["_row_first"]).group_by(keys, use_threads=False)
        packed = blocks.aggregate([(column, "list") for column in daily_cols])
        return packed.rename_columns([*keys, *daily_cols]).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += len(batch)
            if row_count >= ROWS_PACKED_AT_ONCE:
                yield from pack_chunk(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield from pack_chunk(chunk)

    array_cols = [array(column).alias(column) for column in daily_cols]
    return df.mapInArrow(pack_partition, df.select(*keys, *array_cols).schema)


def _build_daily_array(sql_for_offset: Callable[[int], str]) -> Column:
    return expr(f"array({', '.join(map(sql_for_offset, range(DAYS_PER_ROW)))})")
