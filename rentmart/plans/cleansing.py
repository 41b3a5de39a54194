"""Cleansing jobs that merge the mart's duplicate apartments and hosts into one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnotnull, least, lit, when
from pyspark.sql.types import StructType

from rentmart.concurrency import run_concurrently
from rentmart.functions.arithmetic import sum_or_zero
from rentmart.operators.duplicates import (
    group_records,
    group_records_in_parts,
    merge_duplicates,
)
from rentmart.plans.mart import compute_mart_table, store_mart_table
from rentmart.schemas import (
    CLEANSED_APARTMENT_SCHEMA,
    CLEANSED_HOST_SCHEMA,
    MART_APARTMENT_SCHEMA,
)
from rentmart.sources.dumps import write_json_lines, build_timestamped_path
from rentmart.sources.warehouse import CLEANSED, MART, Warehouse, save_table
from rentmart.sources.workspace import checkpoint, new_workspace

APARTMENT_KEY = ("host_id", "listing_id")
HOST_KEY = ("host_id",)
SAMPLE_ROWS = 100
RECORDS_PER_DUMP_LINE = 10_000

# Merged minimum stays are capped at a year and maximum stays floored at 0. Nulls take these bounds.
MIN_NIGHT_UPPER_BOUND = 365
MAX_NIGHT_LOWER_BOUND = 0


def select_apartment_columns(apartment: DataFrame) -> DataFrame:
    """Rename and select mart apartment columns to match the cleansed schema, key first."""
    column_mapping = {
        "minimum_nights": "min_night",
        "maximum_nights": "max_night",
        "availability_365": "availability",
    }
    return apartment.withColumnsRenamed(column_mapping).select(
        *CLEANSED_APARTMENT_SCHEMA.names
    )


def merge_apartments(apartment: DataFrame) -> DataFrame:
    """Return one row per host and listing, with mean prices and the widest range of stay lengths.

    Duplicates are treated as rooms of one unit, so their review counts are summed, as is the
    availability of those with a price. Availability may therefore exceed 365.
    """
    aggs = {
        "price": avg("price"),
        "min_night": least(F.min("min_night"), lit(MIN_NIGHT_UPPER_BOUND)),
        "max_night": greatest(F.max("max_night"), lit(MAX_NIGHT_LOWER_BOUND)),
        "availability": sum_or_zero(when(isnotnull("price"), col("availability"))),
        "number_of_reviews": sum_or_zero("number_of_reviews"),
        "reviews_per_month": avg("reviews_per_month"),
    }
    same_row_columns = ["name", "room_type", "city", "last_review"]
    merged = merge_duplicates(
        select_apartment_columns(apartment), APARTMENT_KEY, same_row_columns, aggs
    )
    return merged.select(*CLEANSED_APARTMENT_SCHEMA.names)


def select_host_columns(host: DataFrame) -> DataFrame:
    """Select mart host columns in the order of the cleansed schema, key first."""
    return host.select(*CLEANSED_HOST_SCHEMA.names)


def merge_hosts(host: DataFrame) -> DataFrame:
    """Return one row per host, summing the listing counts of its duplicates."""
    aggs = {"listings_count": sum_or_zero("listings_count")}
    return merge_duplicates(select_host_columns(host), HOST_KEY, ["host_name"], aggs)


@dataclass(frozen=True)
class CleansingJob:
    """Reads ``columns`` from a table, merges duplicates and saves the result with ``schema``."""

    columns: Sequence[str]
    key: Sequence[str]
    keyed: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    schema: StructType

    def run(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        limit: int | None = None,
        dump_root: str | None = None,
    ) -> DataFrame:
        """Overwrite the table ``target`` with the merged rows of ``source`` and return them.

        ``limit`` takes a deterministic sample: the first rows sorted by ``columns``. With
        ``dump_root``, the raw, grouped and merged stages are also written as JSON Lines, in a new
        directory for each run.
        """
        raw = spark.table(source).select(*self.columns)
        if limit is not None:
            raw = checkpoint(raw.orderBy(*self.columns).limit(limit))
        save_merged = partial(save_table, self.merge(raw), target, self.schema)
        if dump_root is None:
            return save_merged()

        dump_dir = build_timestamped_path(dump_root)
        grouped = group_records_in_parts(
            self.keyed(raw), self.key, RECORDS_PER_DUMP_LINE
        )
        write_tasks = [
            lambda: write_json_lines(raw, f"{dump_dir}/raw"),
            lambda: write_json_lines(grouped, f"{dump_dir}/grouped"),
            lambda: write_json_lines(save_merged(), f"{dump_dir}/merged"),
        ]
        run_concurrently(spark, write_tasks)
        return spark.table(target)


APARTMENT_JOB = CleansingJob(
    MART_APARTMENT_SCHEMA.names,
    APARTMENT_KEY,
    select_apartment_columns,
    merge_apartments,
    CLEANSED_APARTMENT_SCHEMA,
)
HOST_JOB = CleansingJob(
    CLEANSED_HOST_SCHEMA.names,
    HOST_KEY,
    select_host_columns,
    merge_hosts,
    CLEANSED_HOST_SCHEMA,
)
CLEANSING_JOBS = {"apartment": APARTMENT_JOB, "host": HOST_JOB}


def cleanse(
    warehouse: Warehouse, name: str, limit: int | None = None, dump: bool = False
) -> DataFrame:
    """Cleanse a mart table. With ``limit``, write to ``<name>_trial`` instead of the real table."""
    warehouse.create_layers(CLEANSED)
    return CLEANSING_JOBS[name].run(
        warehouse.spark,
        source=warehouse.table(MART, name),
        target=warehouse.table(CLEANSED, name if limit is None else f"{name}_trial"),
        limit=limit,
        dump_root=warehouse.folder("dumps", name) if dump else None,
    )


def run_apartment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mart's apartments to one row per host and listing, dumping each stage."""
    return _cleanse_in_temp_warehouse(spark, data_dir, "apartment")


def run_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mart's hosts to one row per host, dumping each stage."""
    return _cleanse_in_temp_warehouse(spark, data_dir, "host")


def run_apartment_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the apartment job on the first ``SAMPLE_ROWS`` mart rows, writing to a trial table."""
    return _cleanse_in_temp_warehouse(spark, data_dir, "apartment", SAMPLE_ROWS)


def run_host_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the host job on the first ``SAMPLE_ROWS`` mart rows, writing to a trial table."""
    return _cleanse_in_temp_warehouse(spark, data_dir, "host", SAMPLE_ROWS)


def run_group_apartment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mart rows by host and listing, and dump one JSON line per group."""
    apartments = select_apartment_columns(
        compute_mart_table(spark, data_dir, "apartment")
    )
    groups = checkpoint(group_records(apartments, APARTMENT_KEY))
    write_json_lines(groups, f"{new_workspace(spark)}/grouped")
    return groups


def run_group_apartment_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and dump mart rows by host and listing, splitting large groups into numbered parts."""
    apartments = checkpoint(
        select_apartment_columns(compute_mart_table(spark, data_dir, "apartment"))
    )
    parts = checkpoint(
        group_records_in_parts(apartments, APARTMENT_KEY, RECORDS_PER_DUMP_LINE)
    )
    write_json_lines(parts, f"{new_workspace(spark)}/grouped")
    return parts


def _cleanse_in_temp_warehouse(
    spark: SparkSession, data_dir: str, name: str, limit: int | None = None
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    store_mart_table(warehouse, data_dir, name)
    return cleanse(warehouse, name, limit, dump=True)
