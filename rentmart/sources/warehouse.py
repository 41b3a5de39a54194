"""Warehouse storage, with one catalog namespace and one folder per layer.

Tables are never overwritten in place. Each write goes to a new version folder, and the catalog
location is updated once the write completes. The table and its views therefore stay queryable
during a write and after a failed one.
"""

from __future__ import annotations

import posixpath
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentmart.sources.filesystem import Folder
from rentmart.sources.workspace import new_workspace

STAGING = "staging"
MART = "mart"
CLEANSED = "cleansed"
REPORT = "report"

VERSION_PATTERN = re.compile(r"v\d{9}")
SUCCESS_MARKER = "_SUCCESS"


def save_table(
    df: DataFrame, table: str, schema: StructType | None = None
) -> DataFrame:
    """Replace a namespace-qualified table with ``df`` and return the saved table.

    Files are written under the namespace's location. If ``schema`` is given, it is enforced
    exactly. Missing columns raise an error, whereas ``DataFrame.to`` would fill them with nulls.
    """
    spark = df.sparkSession
    if schema is not None:
        if missing_cols := [name for name in schema.names if name not in df.columns]:
            raise ValueError(f"Rows for {table} lack the columns {missing_cols}")
        df = df.to(schema)
    namespace, _, name = table.rpartition(".")
    location = dict(spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect())["Location"]
    return _save_version(df, table, f"{unquote(location)}/{name}")


class Warehouse:
    """Manages tables named ``<prefix>_<layer>.<name>``, stored under ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "rentmart"):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", prefix):
            raise ValueError(f"Not a usable namespace prefix: {prefix!r}")
        self.spark = spark
        self.root = Folder(spark, root).absolute
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder, isolated from other runs."""
        root = new_workspace(spark)
        return cls(spark, root, prefix=posixpath.basename(root))

    def folder(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def table(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.prefix}_{layer}.{name}"

    def create_layers(self, *layers: str) -> None:
        """Create each layer's namespace if it doesn't exist."""
        for layer in layers:
            statement = (
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}_{layer} LOCATION :folder"
            )
            self.spark.sql(statement, args={"folder": self.folder(layer)})

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def save(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Replace a table, creating its namespace if needed, and return the saved table."""
        self.create_layers(layer)
        return _save_version(df, self.table(layer, name), self.folder(layer, name))

    def current_folder(self, layer: str, name: str) -> str | None:
        """Return the folder of the table's latest complete version, or None if there is none."""
        latest_first = reversed(
            _list_version_paths(self.spark, self.folder(layer, name))
        )
        committed = (
            path
            for path in latest_first
            if Folder(self.spark, path).holds(SUCCESS_MARKER)
        )
        return next(committed, None)

    def superseded_folders(self, layer: str, name: str) -> list[str]:
        """List the version folders older than the current one, which a retention job may delete."""
        current = self.current_folder(layer, name) or ""
        return [
            path
            for path in _list_version_paths(self.spark, self.folder(layer, name))
            if path < current
        ]

    def attach(
        self,
        layer: str,
        name: str,
        folder: str | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Register existing Parquet files in the catalog, defaulting to the current version."""
        folder = folder or self.current_folder(layer, name)
        if folder is None:
            raise FileNotFoundError(
                f"No complete table lies in {self.folder(layer, name)}"
            )
        self.create_layers(layer)
        _set_table_location(self.spark, self.table(layer, name), folder, schema)

    def publish(self, name: str, query: str) -> DataFrame:
        """Create or replace a view in the report namespace and return it as a DataFrame."""
        self.create_layers(REPORT)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(REPORT, name)} AS {query}")
        return self.read(REPORT, name)


def _list_version_paths(spark: SparkSession, root: str) -> list[str]:
    return [
        f"{root}/{name}"
        for name in Folder(spark, root).names()
        if VERSION_PATTERN.fullmatch(name)
    ]


def _save_version(df: DataFrame, table: str, root: str) -> DataFrame:
    spark = df.sparkSession
    latest_version = max(
        (int(path.rpartition("v")[2]) for path in _list_version_paths(spark, root)),
        default=0,
    )
    path = f"{root}/v{latest_version + 1:09d}"
    df.write.parquet(path)
    # Spark writes the success marker itself unless it is disabled in the cluster config.
    if not (folder := Folder(spark, path)).holds(SUCCESS_MARKER):
        folder.add_text(SUCCESS_MARKER, "")
    _set_table_location(spark, table, path, df.schema)
    return spark.table(table)


def _set_table_location(
    spark: SparkSession, table: str, folder: str, schema: StructType | None
) -> None:
    """Set a table's location. This is metadata-only, and atomic unless the schema changes."""
    if spark.catalog.tableExists(table):
        schema = schema or spark.read.parquet(folder).schema
        if spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", args={"folder": folder}
            )
            return
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} has other columns, and dropping it would delete its files"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(
        table, folder, "parquet", schema, recursiveFileLookup="true"
    )
