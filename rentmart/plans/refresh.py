"""End-to-end warehouse refresh: landing files, staging, mart, cleansing, checks and reports.

Only new files are parsed. Once a downstream table is built, a marker file in its folder records a
fingerprint of its staged input files. A run therefore skips only the tables that are complete and
up to date, whether the previous run was interrupted or only some entities have new files.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentmart.concurrency import run_concurrently
from rentmart.operators.keys import count_rows
from rentmart.operators.reshape import union_all
from rentmart.plans.cleansing import CLEANSING_JOBS, cleanse
from rentmart.plans.integrity import check_cleansed_tables
from rentmart.plans.mart import MART_TABLES, build_cities, build_mart_table
from rentmart.plans.reports import REPORTS, publish_report
from rentmart.plans.staging import register_staging_tables, load_entity
from rentmart.schemas import ENTITIES, Entity
from rentmart.sources.filesystem import Folder
from rentmart.sources.landing import land_deliveries
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import CLEANSED, MART, REPORT, STAGING, Warehouse

log = logging.getLogger(__name__)

PUBLISHED_OBJECTS = {
    MART: [*MART_TABLES, "cities"],
    CLEANSED: [*CLEANSING_JOBS],
    REPORT: [*REPORTS],
}


def refresh_warehouse(warehouse: Warehouse, landing: str | None) -> DataFrame:
    """Refresh the warehouse from the landing folder and return each published object's row count.

    If ``landing`` is None, build from the existing staging tables, e.g. those loaded by a stream.
    Key check results are logged and saved to the cleansed layer's ``key_checks`` table.
    """
    warehouse.create_layers(STAGING, MART, CLEANSED, REPORT)

    def stage_entity(entity: Entity) -> tuple[str, str]:
        if landing is None:
            register_staging_tables(warehouse, entity)
        else:
            load_entity(warehouse, landing, entity)
        files = warehouse.read(STAGING, entity.table).inputFiles()
        return entity.table, _compute_digest(sorted(map(posixpath.basename, files)))

    fingerprints = run_concurrently(
        warehouse.spark, [partial(stage_entity, entity) for entity in ENTITIES.values()]
    )
    run = _RefreshRun(warehouse, dict(fingerprints))
    for step, layer in ((run.model, MART), (run.cleanse, CLEANSED)):
        run_concurrently(
            warehouse.spark, [partial(step, name) for name in PUBLISHED_OBJECTS[layer]]
        )
    run.check_keys()
    for name in PUBLISHED_OBJECTS[REPORT]:
        publish_report(warehouse, name)
    return count_published_rows(warehouse)


def open_warehouse(warehouse: Warehouse) -> None:
    """Register a warehouse's existing tables and report views in a new session's catalog."""
    entities_by_table = {entity.table: entity for entity in ENTITIES.values()}
    for layer in (STAGING, MART, CLEANSED):
        for name in Folder(warehouse.spark, warehouse.folder(layer)).names():
            if layer == STAGING and name in entities_by_table:
                register_staging_tables(warehouse, entities_by_table[name])
            elif warehouse.current_folder(layer, name):
                warehouse.attach(layer, name)
    if warehouse.current_folder(CLEANSED, "key_checks"):
        for name in PUBLISHED_OBJECTS[REPORT]:
            publish_report(warehouse, name)


def count_published_rows(warehouse: Warehouse) -> DataFrame:
    """Return (layer, object_name, row_count) per mart table, cleansed table and report view."""
    return union_all(
        count_rows(warehouse.read(layer, name)).selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS object_name", "row_count"
        )
        for layer, names in PUBLISHED_OBJECTS.items()
        for name in names
    )


def run_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the delivered CSV files and return the published row counts."""
    warehouse = Warehouse.scratch(spark)
    deliveries = read_table(spark, data_dir, "csv_deliveries")
    return refresh_warehouse(
        warehouse, land_deliveries(deliveries, warehouse.folder("landing"))
    )


def _compute_digest(values: Iterable[str]) -> str:
    return hashlib.sha256(" ".join(values).encode()).hexdigest()


@dataclass(frozen=True)
class _RefreshRun:
    """The steps of one refresh. Each builds a table, or just registers it if it is up to date."""

    warehouse: Warehouse
    fingerprints: Mapping[str, str]

    def model(self, name: str) -> None:
        if name in MART_TABLES:
            read_staging = partial(read_table, self.warehouse.spark, self.warehouse)
            build = partial(build_mart_table, self.warehouse, read_staging, name)
            self._unless_current(MART, name, MART_TABLES[name].inputs, build)
        else:
            self._unless_current(MART, name, [], partial(build_cities, self.warehouse))

    def cleanse(self, name: str) -> None:
        build = partial(cleanse, self.warehouse, name)
        self._unless_current(CLEANSED, name, MART_TABLES[name].inputs, build)

    def check_keys(self) -> None:
        def build_key_checks() -> None:
            self.warehouse.save(
                CLEANSED, "key_checks", check_cleansed_tables(self.warehouse)
            )

        self._unless_current(
            CLEANSED, "key_checks", MART_TABLES["apartment"].inputs, build_key_checks
        )
        for check in self.warehouse.read(CLEANSED, "key_checks").collect():
            level = logging.INFO if check.passed else logging.ERROR
            message = (
                "%(check_name)s: %(violations)d violations in %(checked_rows)d rows"
            )
            log.log(level, message, check.asDict())

    def _unless_current(
        self,
        layer: str,
        name: str,
        input_tables: Iterable[str],
        build: Callable[[], object],
    ) -> None:
        spark = self.warehouse.spark
        get_current_folder = partial(self.warehouse.current_folder, layer, name)
        marker = f"_BUILT_FROM_{_compute_digest(self.fingerprints[table] for table in input_tables)}"
        if (folder := get_current_folder()) and Folder(spark, folder).holds(marker):
            self.warehouse.attach(layer, name, folder)
        else:
            log.info("Building %s", self.warehouse.table(layer, name))
            build()
            Folder(spark, get_current_folder()).add_text(marker, "")
