"""Ratios and statistics that return null instead of raising when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return try_divide(100 * (new - old), old)


def spread(column: str) -> Column:
    """Aggregate: return the column's range (max minus min)."""
    return F.max(column).cast("double") - F.min(column).cast("double")


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns.

    Avoids Spark's ``corr``, which raises on a constant column in ANSI mode.
    """
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def slope(y: str, x: str) -> Column:
    """Aggregate: return the least-squares slope of ``y`` on ``x``, for non-null columns."""
    return try_divide(covar_pop(x, y), var_pop(x))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def share_of(condition: Column) -> Column:
    """Aggregate: return the fraction of all rows that satisfy the condition."""
    return count_if(condition) / count("*")
