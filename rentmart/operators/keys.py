"""Key profiling. Each function returns one row, even for empty tables, and tolerates bad data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull


def count_rows(df: DataFrame) -> DataFrame:
    """Return the table's ``row_count``."""
    return df.selectExpr("count(*) AS row_count")


def profile_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the number of rows with the number of distinct keys, where null counts as a value."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "count(*) AS distinct_keys",
            f"coalesce(sum(copies) FILTER (WHERE {has_null_key}), 0) AS null_key_rows",
        )
        .selectExpr("*", "row_count = distinct_keys AS is_unique")
    )


def profile_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, weight: str = "1"
) -> DataFrame:
    """Count the child rows whose key has no parent. Each row counts as ``weight`` rows.

    ``not_in_rows`` is the count that ``key NOT IN (SELECT key FROM parent)`` would give: zero if
    the parent contains a null key. Both sides are counted per key in one aggregation, so unlike
    ``NOT IN`` this doesn't broadcast the parent.
    """

    def sum_where(column: str, condition: str = "true") -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

    return (
        child.selectExpr(key, f"{weight} AS children", "0 AS parents")
        .union(parent.selectExpr(key, "0", "1"))
        .groupBy(key)
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
        .withColumn("is_null", isnull(key))
        .selectExpr(
            f"{sum_where('children')} AS child_rows",
            f"{sum_where('children', 'is_null')} AS null_child_rows",
            f"{sum_where('parents', 'is_null')} AS null_parent_rows",
            f"{sum_where('children', 'parents = 0 AND NOT is_null')} AS orphan_rows",
        )
        .selectExpr("*", "if(null_parent_rows = 0, orphan_rows, 0) AS not_in_rows")
    )
