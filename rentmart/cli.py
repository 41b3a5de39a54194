"""Command-line interface: ``python -m rentmart <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentmart.operators.keys import profile_primary_key
from rentmart.plans.cleansing import CLEANSING_JOBS, cleanse
from rentmart.plans.detection import load_with_inferred_types, load_files
from rentmart.plans.refresh import open_warehouse, refresh_warehouse
from rentmart.plans.stored import execute_query
from rentmart.registry import discover_queries
from rentmart.schemas import INPUT_SCHEMAS
from rentmart.session import get_or_create_session
from rentmart.sources.landing import land_deliveries
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import MART, Warehouse
from rentmart.streaming.staging import StagingStream


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentmart").setLevel(logging.INFO)
    result = options.action(options)
    if result is not None:
        result.show(options.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentmart")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, uses_warehouse: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        if uses_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
            sub.add_argument(
                "--prefix", default="rentmart", help="start of its namespaces' names"
            )
        return sub

    land = add_command("land", _land_deliveries)
    land.add_argument("--data", required=True, help="folder of input tables")
    land.add_argument("--landing", required=True, help="folder to put the CSV files in")

    refresh = add_command("refresh", _refresh_warehouse, uses_warehouse=True)
    refresh.add_argument(
        "--landing", help="folder of CSV files, unless watch loads them"
    )

    detect = add_command("detect", _load_with_inferred_schema, uses_warehouse=True)
    detect.add_argument(
        "--landing", required=True, help="folder of delivered CSV files"
    )

    watch = add_command("watch", _ingest_new_files, uses_warehouse=True)
    watch.add_argument("--landing", required=True, help="folder of delivered CSV files")
    watch.add_argument(
        "--every", help="keep running and look at this interval, e.g. '5 minutes'"
    )

    cleansing = add_command("cleanse", _cleanse_table, uses_warehouse=True)
    cleansing.add_argument("table", choices=CLEANSING_JOBS)
    cleansing.add_argument(
        "--limit", type=int, help="try the job on this many rows, in a trial table"
    )

    load = add_command("load", _load_csv, uses_warehouse=True)
    load.add_argument("table", help="name of the new staging table")
    load.add_argument("--csv", required=True, help="a CSV file, or a folder of them")

    add_command("sql", _run_sql, uses_warehouse=True).add_argument("statement")

    query = add_command("query", _run_named_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    source_group = query.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of input tables")
    source_group.add_argument("--warehouse", help="folder of a refreshed warehouse")
    query.add_argument(
        "--prefix", default="rentmart", help="start of the warehouse's namespaces"
    )
    query.add_argument("--output", help="new folder for the whole result, as Parquet")

    add_command("list", _list_queries)
    return parser


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(get_or_create_session(), options.warehouse, options.prefix)


def _land_deliveries(options: argparse.Namespace) -> None:
    """Unpack the table of deliveries into CSV files."""
    land_deliveries(
        read_table(get_or_create_session(), options.data, "csv_deliveries"),
        options.landing,
    )


def _refresh_warehouse(options: argparse.Namespace) -> DataFrame:
    """Refresh staging, mart, cleansed tables and reports from the CSV files."""
    return refresh_warehouse(_open_warehouse(options), options.landing)


def _ingest_new_files(options: argparse.Namespace) -> DataFrame:
    """Append new CSV files to staging with exactly-once semantics."""
    stream = StagingStream(_open_warehouse(options))
    stream.watch(options.landing, options.every).awaitTermination()
    return stream.result()


def _cleanse_table(options: argparse.Namespace) -> DataFrame:
    """Merge duplicates in a mart table, dump each stage and check the result's primary key."""
    warehouse = _open_warehouse(options)
    warehouse.attach(MART, options.table)
    cleansed = cleanse(warehouse, options.table, options.limit, dump=True)
    return profile_primary_key(cleansed, CLEANSING_JOBS[options.table].key)


def _load_csv(options: argparse.Namespace) -> DataFrame:
    """Load an arbitrary CSV file into its own staging table, inferring the schema."""
    if options.table.lower() in INPUT_SCHEMAS:
        raise SystemExit(
            f"The staging table {options.table} is filled from the landing folder"
        )
    return load_files(_open_warehouse(options), options.csv, options.table)


def _load_with_inferred_schema(options: argparse.Namespace) -> DataFrame:
    """Load landed files into one table per entity and market, inferring the schema."""
    return load_with_inferred_types(_open_warehouse(options), options.landing)


def _run_sql(options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the warehouse's tables and views."""
    open_warehouse(_open_warehouse(options))
    return get_or_create_session().sql(options.statement)


def _run_named_query(options: argparse.Namespace) -> DataFrame | None:
    """Run a named query on a folder of input tables, or on a warehouse."""
    if options.data:
        result = discover_queries()[options.name](get_or_create_session(), options.data)
    else:
        open_warehouse(_open_warehouse(options))
        result = execute_query(_open_warehouse(options), options.name)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return None


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:38}{query.__doc__.splitlines()[0]}")
