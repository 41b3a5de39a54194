"""Discover the library's named queries and load their reference SQL."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("rentmart.plans", "rentmart.models", "rentmart.streaming")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every ``run_<name>(spark, data_dir)`` function in the library, keyed by name."""
    modules = [
        importlib.import_module(f"{package}.{module.name}")
        for package in QUERY_PACKAGES
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__)
    ]
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference queries from the packages' ``sql`` folders, keyed by name.

    They compute expected results directly from the input tables, without optimising for scale, and
    tests compare the Spark output against them. A ``-- uses: a, b`` line includes other files as
    CTEs.
    """
    folders = [resources.files(package) / "sql" for package in QUERY_PACKAGES]
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }
    return {
        name: _build_sql_with_ctes(name, sql_by_name) for name in sorted(sql_by_name)
    }


def _build_sql_with_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        directives = re.findall(r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE)
        deps[current] = [dep for line in directives for dep in line.split(", ")]
        pending += deps[current]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
