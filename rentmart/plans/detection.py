"""Schema inference, loading and schema drift detection for CSV files without a declared schema."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from rentmart.concurrency import run_concurrently
from rentmart.functions.parsing import TYPE_PATTERNS, split_fields_sql, parse
from rentmart.operators.joins import join_null_safe
from rentmart.operators.reshape import union_all
from rentmart.plans.staging import infer_csv_types
from rentmart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    ENTITIES,
    STRING,
    build_schema,
)
from rentmart.sources.csv import RecordReader
from rentmart.sources.landing import FILE_COLUMNS, land_deliveries, list_files
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import STAGING, Warehouse
from rentmart.sources.workspace import checkpoint

MIN_TYPE_MATCH_RATIO = 0.99
SOURCE_KEY = ("entity", "market")
TYPES_BY_NAME = {
    kind.simpleString(): kind for kind in (BIGINT, DOUBLE, DATE, BOOLEAN, STRING)
}
# Per-type SQL expression that is summed to compute a column's control total.
CONTROL_TOTAL_EXPRS = {
    "bigint": "abs(double({}))",
    "double": "abs({})",
    "date": "unix_date({})",
    "boolean": "int({})",
    "string": "length({})",
}
CONTROL_TOTALS_SCHEMA = (
    "entity string, market string, column_name string, stored_type string, loaded_rows bigint, "
    "rejected_rows bigint, filled_values bigint, control_total double"
)


def infer_column_types(
    records: DataFrame, keys: Sequence[str], min_share: float = MIN_TYPE_MATCH_RATIO
) -> DataFrame:
    """Return the ``type`` and lowest position (``place``) per file group and lowercase column name.

    Infers the narrowest type matching at least ``min_share`` of the group's non-empty values.
    Ignores records with the wrong field count. Duplicate header names use the first occurrence.
    """
    is_value = "NOT is_header AND text != ''"
    match_count_exprs = [
        f"count_if({is_value} AND {parse('text', t)} IS NOT NULL) AS {t}"
        for t in TYPE_PATTERNS
    ]
    count_cols = ["filled", *TYPE_PATTERNS]
    file_counts = (
        records.selectExpr("*", f"{split_fields_sql('record')} AS fields")
        .selectExpr(
            "*", "posexplode(if(size(fields) = width, fields, NULL)) AS (place, text)"
        )
        .groupBy(
            *keys, "file_id", "place", expr("if(is_header, lower(text), NULL) AS name")
        )
        .agg(expr(f"count_if({is_value}) AS filled"), *map(expr, match_count_exprs))
        .groupBy(*keys, "file_id", "place")
        .agg(
            F.max("name").alias("name"), *[F.sum(col).alias(col) for col in count_cols]
        )
    )
    min_ratio = Fraction(str(min_share))
    threshold = greatest(F.sum("filled") * min_ratio.numerator, lit(1))
    candidate_types = [
        when(F.sum(name) * min_ratio.denominator >= threshold, name)
        for name in TYPE_PATTERNS
    ]
    return (
        _deduplicate_column_names(file_counts.filter(F.col("name") != ""), "place")
        .groupBy(*keys, "name")
        .agg(
            F.min("place").alias("place"),
            coalesce(*candidate_types, lit("string")).alias("type"),
        )
    )


def load_files(warehouse: Warehouse, path: str, table: str) -> DataFrame:
    """Overwrite a staging table with the CSV files at ``path``, using inferred types."""
    files = list_files(warehouse.spark, [path])
    column_types = _infer_schemas(files, [], MIN_TYPE_MATCH_RATIO).get(())
    if not column_types:
        raise ValueError(f"No file ending in .csv at {path} has a header")
    return _parse_and_save(warehouse, files, table, column_types)[0]


def load_with_inferred_types(
    warehouse: Warehouse, landing_dir: str, min_share: float = MIN_TYPE_MATCH_RATIO
) -> DataFrame:
    """Overwrite one staging table per entity and market, and return their control totals.

    Rejected records are written to ``<table>_rejected`` with their file ID and rejection reason.
    """
    files = list_files(warehouse.spark, [landing_dir])

    def load_source(
        entity: str, market: str | None, column_types: Mapping[str, str]
    ) -> DataFrame:
        source_files = files.filter(
            F.col("entity").eqNullSafe(entity) & F.col("market").eqNullSafe(market)
        )
        totals = _compute_control_totals(
            *_parse_and_save(
                warehouse,
                source_files,
                get_inferred_table_name(entity, market),
                column_types,
            )
        )
        return totals.withColumns({"entity": lit(entity), "market": lit(market)})

    schemas = _infer_schemas(files, SOURCE_KEY, min_share)
    load_tasks = [
        partial(load_source, *source_key, column_types)
        for source_key, column_types in schemas.items()
    ]
    empty_totals = warehouse.spark.createDataFrame([], CONTROL_TOTALS_SCHEMA).limit(0)
    return union_all([empty_totals, *run_concurrently(warehouse.spark, load_tasks)])


def get_inferred_table_name(entity: str | None, market: str | None) -> str:
    """Return a source's table name, with a checksum to avoid case and punctuation collisions."""
    slug = re.sub("[^a-z0-9]+", "_", f"{entity} {market or 'all'}".lower()).strip("_")
    return f"detected_{slug}_{zlib.crc32(repr((entity, market)).encode()):08x}"


def detect_csv_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Report how each source's files differ from the declared schema and when the drift began.

    Detects missing and extra columns, and mismatches in case, column order and type.
    ``ongoing`` indicates whether the difference is still present in the source's latest file.
    """
    known_deliveries = deliveries.filter(F.col("entity").isin(*ENTITIES))
    files = known_deliveries.select(*FILE_COLUMNS)
    inferred_columns = infer_csv_types(RecordReader().from_contents(known_deliveries))
    normalised_columns = inferred_columns.withColumn("name", lower("column_name"))
    actual_columns = _deduplicate_column_names(normalised_columns, "column_position")
    declared_columns = files.select("file_id", inline(_get_declared_columns()))
    is_matched = isnotnull("declared_type") & isnotnull("column_position")

    def rank_by(position_col: str) -> Column:
        return count_if(is_matched).over(
            Window.partitionBy("file_id").orderBy(position_col)
        )

    def flag_drift(
        drift_type: str, condition: Column, actual: Column = lit(None)
    ) -> Column:
        drift = struct(
            lit(drift_type).alias("difference"), actual.cast("string").alias("found")
        )
        return when(condition, drift)

    header_name = F.col("column_name")
    inferred_type = F.col("inferred_type")
    is_reordered = rank_by("column_position") != rank_by("declared_position")
    is_type_mismatch = (F.col("filled_values") > 0) & (
        inferred_type != F.col("declared_type")
    )
    differences = array(
        flag_drift("missing", isnull("column_position")),
        flag_drift("extra", isnull("declared_type")),
        flag_drift("case", is_matched & (header_name != F.col("name")), header_name),
        flag_drift("order", is_matched & is_reordered),
        flag_drift("type", is_type_mismatch, inferred_type),
    )
    delivery_order = struct("delivered_at", "file_id")
    drift_periods = (
        actual_columns.join(declared_columns, ["file_id", "name"], "full")
        .withColumn("differences", array_compact(differences))
        .select("file_id", F.col("name").alias("column_name"), inline("differences"))
        .join(files, "file_id")
        .groupBy(*SOURCE_KEY, "column_name", "difference", "found")
        .agg(
            count("*").alias("files"),
            F.min(delivery_order).alias("first"),
            F.max(delivery_order).alias("last"),
        )
    )
    latest_deliveries = files.groupBy(*SOURCE_KEY).agg(
        F.max(delivery_order).alias("latest")
    )
    return join_null_safe(drift_periods, latest_deliveries, SOURCE_KEY).selectExpr(
        *drift_periods.drop("first", "last").columns,
        "first.file_id AS first_file_id",
        "first.delivered_at AS began_at",
        "last.delivered_at AS last_seen_at",
        "last = latest AS ongoing",
    )


def run_load_detected_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files with inferred types and return per-column control totals."""
    warehouse = Warehouse.scratch(spark)
    deliveries = read_table(spark, data_dir, "csv_deliveries")
    return load_with_inferred_types(
        warehouse, land_deliveries(deliveries, warehouse.folder("landing"))
    )


def run_csv_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the delivered files, with first-seen and last-seen timestamps."""
    return detect_csv_schema_drift(read_table(spark, data_dir, "csv_deliveries"))


def _deduplicate_column_names(columns: DataFrame, position_col: str) -> DataFrame:
    first_position = F.min(position_col).over(Window.partitionBy("file_id", "name"))
    return (
        columns.withColumn("first", first_position)
        .filter(f"{position_col} = first")
        .drop("first")
    )


def _get_declared_columns() -> Column:
    """Return an array expression listing the declared columns of each row's entity."""

    def build_structs_sql(entity: str) -> str:
        return ", ".join(
            f"struct('{f.name}' AS name, '{f.dataType.simpleString()}' AS declared_type,"
            f" {position} AS declared_position)"
            for position, f in enumerate(ENTITIES[entity].fields)
        )

    when_clauses = " ".join(
        f"WHEN '{entity}' THEN array({build_structs_sql(entity)})"
        for entity in ENTITIES
    )
    return expr(f"CASE entity {when_clauses} END")


def _infer_schemas(
    files: DataFrame, keys: Sequence[str], min_share: float
) -> dict[tuple, dict[str, str]]:
    """Infer each target table's schema. Only column metadata is collected to the client."""
    columns = infer_column_types(
        RecordReader().from_listing(files), keys, min_share
    ).collect()
    schemas: dict[tuple, dict[str, str]] = {}
    for *key, name, _, type_name in sorted(
        columns, key=lambda row: (row.place, row.name)
    ):
        schemas.setdefault(tuple(key), {})[name] = type_name
    return schemas


def _parse_and_save(
    warehouse: Warehouse, files: DataFrame, table: str, column_types: Mapping[str, str]
) -> list[DataFrame]:
    """Parse the files once, then save and return the valid and rejected records."""
    # Use positional column names until the write, since headers can contain arbitrary names.
    positional_schema = build_schema(
        **{
            f"c{i}": TYPES_BY_NAME[dtype]
            for i, dtype in enumerate(column_types.values())
        }
    )
    reader = RecordReader(positional_schema, header_names=list(column_types))
    records = reader.validate(reader.from_listing(files).filter("NOT is_header"))
    rejected_record_expr = "if(reason IS NULL, NULL, record) AS record"
    parsed_records = checkpoint(
        records.selectExpr(
            *positional_schema.names, "file_id", rejected_record_expr, "reason"
        )
    )
    valid_records = (
        parsed_records.filter("reason IS NULL")
        .select(*positional_schema.names)
        .toDF(*column_types)
    )
    rejected_records = parsed_records.filter("reason IS NOT NULL").select(
        "file_id", "record", "reason"
    )
    return [
        warehouse.save(STAGING, table, valid_records),
        warehouse.save(STAGING, f"{table}_rejected", rejected_records),
    ]


def _compute_control_totals(
    valid_records: DataFrame, rejected_records: DataFrame
) -> DataFrame:
    """Compute one row of control totals per column in a single scan of the stored table."""
    names, dtypes = zip(*valid_records.dtypes, strict=True)
    column_stats_sql = ", ".join(
        f"struct({i} AS place, '{dtype}' AS stored_type, count(c{i}) AS filled_values,"
        f" coalesce(sum(double({CONTROL_TOTAL_EXPRS[dtype].format(f'c{i}')})), 0) AS control_total)"
        for i, dtype in enumerate(dtypes)
    )
    return (
        valid_records.toDF(*[f"c{i}" for i in range(len(names))])
        .selectExpr("count(*) AS loaded_rows", f"inline(array({column_stats_sql}))")
        .withColumn("column_name", lit(list(names))[F.col("place")])
        .withColumn("rejected_rows", rejected_records.selectExpr("count(*)").scalar())
        .drop("place")
    )
