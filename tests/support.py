"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rentmart.registry import load_reference_sql
from rentmart.schemas import INPUT_SCHEMAS

day = datetime.date.fromisoformat


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


DEFAULTS = {
    "market": "Austin",
    "scraped_at": parse_utc_timestamp("2020-06-01"),
    "delivered_at": parse_utc_timestamp("2021-10-01"),
}


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table, filling omitted columns with their default or null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    return pa.Table.from_pylist([{**DEFAULTS, **row} for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and casting timestamps to UTC."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    normalized_columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in columns
    ]
    return list(
        zip(*[column.to_pylist() for column in normalized_columns], strict=True)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that results or lists of tuples match, ignoring row order and floating-point error."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_rows(result), key=_sort_key
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the reference SQL, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_reference_sql()[query_name])
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    return len(actual)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def interrupt_next_call(
    monkeypatch, target, method_name: str, afterwards: bool = False
) -> None:
    """Make a method's next call raise InterruptedError, running it first if ``afterwards`` is set."""
    original = getattr(target, method_name)

    def raise_interrupt(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if afterwards:
            original(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target, method_name, raise_interrupt)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    """Sort by non-float values first, so that floating-point error can't misalign compared rows."""
    exact_values = [
        "a float" if isinstance(value, float) else repr(value) for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]
