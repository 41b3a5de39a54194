"""Load delivered CSV files into typed staging tables.

Each file is parsed once, in the first batch that discovers it. Batches are partitioned by status:

    <warehouse>/staging/<table>/status=loaded/batch=<n>      the table <table>
    <warehouse>/staging/<table>/status=rejected/batch=<n>    the table <table>_rejected
    <warehouse>/staging/<table>/status=header/batch=<n>      one row per file, to track loaded files
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    when,
)
from pyspark.sql.types import StructType

from rentmart.concurrency import run_concurrently
from rentmart.functions.parsing import TYPE_PATTERNS, split_fields_sql, parse
from rentmart.operators.reshape import conform, union_all, union_labelled
from rentmart.schemas import (
    BIGINT,
    ENTITIES,
    RENT_SERIES_SCHEMA,
    STRING,
    TIMESTAMP,
    Entity,
    build_schema,
)
from rentmart.sources.csv import RecordReader
from rentmart.sources.filesystem import Folder
from rentmart.sources.landing import list_entity_folders, land_deliveries, list_files
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import STAGING, Warehouse

SERIES_ENTITIES = ("rental", "homevalue", "inventory")
FILE_METADATA_SCHEMA = build_schema(
    file_id=BIGINT, market=STRING, delivered_at=TIMESTAMP
)
REJECTED_SCHEMA = StructType(
    [*FILE_METADATA_SCHEMA, *build_schema(record=STRING, reason=STRING)]
)


def create_record_reader(entity: Entity) -> RecordReader:
    return RecordReader(entity.fields, entity.multiline)


def bind_staging_to_feed(warehouse: Warehouse, feed: str) -> None:
    """Bind the staging tables to one feed. A second feed would overwrite or duplicate rows."""
    feeds_folder = Folder(warehouse.spark, warehouse.folder("staging_feed"))
    if other_feeds := set(feeds_folder.names()) - {feed}:
        raise ValueError(
            f"Staging in {warehouse.root} is fed by {other_feeds.pop()}, not by {feed}"
        )
    Folder(warehouse.spark, warehouse.folder("staging_feed", feed)).create()


def write_staged(
    warehouse: Warehouse, entity: Entity, records: DataFrame, batch_id: int
) -> None:
    """Validate and write a batch of records, overwriting any earlier attempt at that batch."""
    validated = create_record_reader(entity).validate(records)
    staged = validated.selectExpr(
        *FILE_METADATA_SCHEMA.names,
        *entity.fields.names,
        "if(reason IS NULL, NULL, record) AS record",
        "reason",
        "CASE WHEN is_header THEN 'header' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END"
        " AS status",
    )
    (
        staged.withColumn("batch", lit(batch_id))
        .write.partitionBy("status", "batch")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(warehouse.folder(STAGING, entity.table), mode="overwrite")
    )
    register_staging_tables(warehouse, entity)


def register_staging_tables(warehouse: Warehouse, entity: Entity) -> None:
    """Register or refresh the entity's loaded and rejected tables in the catalog."""
    for status, table, schema in (
        ("loaded", entity.table, StructType([*FILE_METADATA_SCHEMA, *entity.fields])),
        ("rejected", f"{entity.table}_rejected", REJECTED_SCHEMA),
    ):
        folder = warehouse.folder(STAGING, entity.table, f"status={status}")
        Folder(warehouse.spark, folder).create()
        warehouse.attach(STAGING, table, folder, schema)


def load_entity(warehouse: Warehouse, landing: str, entity: Entity) -> DataFrame:
    """Incrementally load the entity's new landing files and return all its accepted rows.

    Files are identified by id, market and delivery time. Loaded files are not reopened and may be
    moved out of the landing folder to keep file listing cheap.
    """
    spark = warehouse.spark
    files = list_files(spark, list_entity_folders(spark, landing, entity.name))
    bind_staging_to_feed(warehouse, "batch_load")
    commits_path = warehouse.folder("staging_feed", "batch_load", entity.table)
    batch_id = len(Folder(spark, commits_path).names())
    new_files = (
        _find_unloaded_files(warehouse, entity, files, batch_id) if batch_id else files
    )
    if new_files is None:
        register_staging_tables(warehouse, entity)
    else:
        write_staged(
            warehouse,
            entity,
            create_record_reader(entity).from_listing(new_files),
            batch_id,
        )
        Folder(spark, f"{commits_path}/{batch_id}").create()
    return warehouse.read(STAGING, entity.table)


def load_staging(
    warehouse: Warehouse, landing: str, entities: Iterable[str] = tuple(ENTITIES)
) -> list[DataFrame]:
    """Load several entities concurrently and return the accepted rows of each."""
    load_tasks = [
        partial(load_entity, warehouse, landing, ENTITIES[name]) for name in entities
    ]
    return run_concurrently(warehouse.spark, load_tasks)


def stage_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, *entities: str
) -> list[DataFrame]:
    """Write the entities' deliveries to the warehouse's landing folder and load them."""
    entity_deliveries = deliveries.filter(col("entity").isin(*entities))
    return load_staging(
        warehouse,
        land_deliveries(entity_deliveries, warehouse.folder("landing")),
        entities,
    )


def build_file_audit(warehouse: Warehouse) -> DataFrame:
    """Count each file's loaded and rejected records in the staging tables."""
    schema = build_schema(file_id=BIGINT, market=STRING, status=STRING)
    reader = warehouse.spark.read.schema(schema)
    staged_by_entity = {
        entity.name: reader.parquet(warehouse.folder(STAGING, entity.table)).select(
            *schema.names
        )
        for entity in ENTITIES.values()
    }
    return (
        union_labelled(staged_by_entity, "entity")
        .groupBy("file_id", "entity", "market")
        .agg(
            count_if(col("status") == "loaded").alias("loaded_rows"),
            count_if(col("status") == "rejected").alias("rejected_rows"),
        )
    )


def summarise_load(file_audit: DataFrame) -> DataFrame:
    """Aggregate file audit counts by entity and market."""
    return file_audit.groupBy("entity", "market").agg(
        count("*").alias("files"),
        F.sum("loaded_rows").alias("loaded_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
    )


def count_rejections_by_reason(warehouse: Warehouse) -> DataFrame:
    """Count rejected records and their distinct source files per entity, market and reason."""
    rejected = {
        e.name: warehouse.read(STAGING, f"{e.table}_rejected")
        for e in ENTITIES.values()
    }
    return (
        union_labelled(rejected, "entity")
        .groupBy("entity", "market", "reason")
        .agg(count("*").alias("records"), count_distinct("file_id").alias("files"))
    )


def infer_csv_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each column in each file.

    Records with the wrong number of fields are ignored; columns without values default to string.
    """
    types = [*TYPE_PATTERNS, "string"]
    type_cases = [
        f"WHEN {parse('text', name)} IS NOT NULL THEN {n}"
        for n, name in enumerate(TYPE_PATTERNS)
    ]
    type_index_sql = f"CASE WHEN is_header OR text = '' THEN NULL {' '.join(type_cases)} ELSE {len(type_cases)} END"
    is_well_formed = "size(fields) = width AND record != ''"
    fields = (
        records.selectExpr("*", f"{split_fields_sql('record')} AS fields")
        .selectExpr("*", f"posexplode(if({is_well_formed}, fields, NULL)) AS (n, text)")
        .selectExpr(
            "file_id",
            "n",
            "if(is_header, text, NULL) AS name",
            f"{type_index_sql} AS fit",
        )
    )
    # Including the name in the grouping key keeps the aggregates numeric, which avoids a sort.
    type_stats = fields.groupBy("file_id", "n", "name").agg(
        count("fit").alias("filled"),
        F.min("fit").alias("narrow"),
        F.max("fit").alias("wide"),
    )
    # Every bigint also parses as a double. No other type patterns overlap.
    has_common_type = (F.min("narrow") == F.max("wide")) | (
        F.max("wide") == types.index("double")
    )
    inferred_type = when(has_common_type, get(lit(types), F.max("wide"))).otherwise(
        "string"
    )
    return type_stats.groupBy("file_id", expr("bigint(n + 1) AS column_position")).agg(
        F.max("name").alias("column_name"),
        inferred_type.alias("inferred_type"),
        F.sum("filled").alias("filled_values"),
    )


def run_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file and count loaded and rejected records per entity and market."""
    warehouse = Warehouse.scratch(spark)
    stage_deliveries(
        warehouse, read_table(spark, data_dir, "csv_deliveries"), *ENTITIES
    )
    return summarise_load(build_file_audit(warehouse))


def run_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file and report rejection reasons for follow-up with data providers."""
    warehouse = Warehouse.scratch(spark)
    stage_deliveries(
        warehouse, read_table(spark, data_dir, "csv_deliveries"), *ENTITIES
    )
    return count_rejections_by_reason(warehouse)


def run_load_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings files, whose titles may span lines, and return the staged rows."""
    (listings,) = _stage_in_temp_warehouse(spark, data_dir, "listings")
    return listings.drop("delivered_at")


def run_load_calendar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly calendar files and return the staged rows."""
    (calendar,) = _stage_in_temp_warehouse(spark, data_dir, "calendar")
    return calendar.drop("delivered_at")


def run_load_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files and return the staged rows."""
    (reviews,) = _stage_in_temp_warehouse(spark, data_dir, "reviews")
    return reviews.drop("delivered_at")


def run_load_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rent, home value and inventory files and return the union of their staged rows."""
    common_schema = StructType(
        [*build_schema(file_id=BIGINT, entity=STRING), *RENT_SERIES_SCHEMA]
    )
    staged = _stage_in_temp_warehouse(spark, data_dir, *SERIES_ENTITIES)
    return union_all(
        conform(series.withColumn("entity", lit(entity)), common_schema)
        for entity, series in zip(SERIES_ENTITIES, staged, strict=True)
    )


def run_infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to reveal schema drift."""
    deliveries = read_table(spark, data_dir, "csv_deliveries")
    return infer_csv_types(RecordReader().from_contents(deliveries))


def _find_unloaded_files(
    warehouse: Warehouse, entity: Entity, files: DataFrame, next_batch_id: int
) -> DataFrame | None:
    """Return the listed files not loaded by a committed batch, or None if there are none."""
    file_key = f"xxhash64({', '.join(FILE_METADATA_SCHEMA.names)})"
    reader = warehouse.spark.read.schema(
        StructType([*FILE_METADATA_SCHEMA]).add("batch", BIGINT)
    )
    folder = Folder(
        warehouse.spark, warehouse.folder(STAGING, entity.table, "status=header")
    )
    folder.create()
    loaded_files = reader.parquet(folder.absolute).filter(col("batch") < next_batch_id)
    # Unlike a join, a filter on the file listing avoids opening files that are already loaded.
    new_keys = (
        files.selectExpr(file_key).subtract(loaded_files.selectExpr(file_key)).collect()
    )
    return (
        files.filter(f"{file_key} IN ({', '.join(f'{key}L' for (key,) in new_keys)})")
        if new_keys
        else None
    )


def _stage_in_temp_warehouse(
    spark: SparkSession, data_dir: str, *entities: str
) -> list[DataFrame]:
    deliveries = read_table(spark, data_dir, "csv_deliveries")
    return stage_deliveries(Warehouse.scratch(spark), deliveries, *entities)
