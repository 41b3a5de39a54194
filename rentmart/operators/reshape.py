"""Union and unpivot helpers for tables from several markets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to a schema by column name, ignoring case.

    Missing columns are filled with nulls and extra columns are dropped.
    """
    columns = {column.lower(): df[column] for column in df.columns}
    return df.select(
        *[
            columns.get(f.name.lower(), lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def union_market_tables(dfs: Mapping[str, DataFrame], schema: StructType) -> DataFrame:
    """Union per-market staging tables into a single table with a ``market`` column.

    Schemas inferred per file can differ: neighbourhoods named by postal code load as numbers.
    Each table is therefore cast to the schema before the union.
    """
    return union_all(
        conform(df.withColumn("market", lit(market)), schema)
        for market, df in dfs.items()
    )


def unpivot_markets(
    wide_df: DataFrame, markets: Sequence[str], value: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a series with one column per market into rows of (market, date, value, city, *carry).

    Null values are kept. A row with a null city is a reading for the market's own city.
    """
    market_columns = [col(market.lower()).alias(market) for market in markets]
    return wide_df.unpivot(
        ["date", "city", *carry], market_columns, "market", value
    ).select("market", "date", value, coalesce("city", "market").alias("city"), *carry)
