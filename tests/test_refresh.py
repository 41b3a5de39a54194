from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rentmart.plans import refresh, staging
from rentmart.plans.integrity import check_cleansed_tables
from rentmart.registry import load_reference_sql
from rentmart.schemas import ENTITIES, INPUT_SCHEMAS
from rentmart.sources.landing import land_deliveries
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import CLEANSED, MART, REPORT, Warehouse
from tests import plain_csv
from tests.support import (
    assert_same_rows,
    run_sql,
    interrupt_next_call,
    table,
    write_tables,
)

SQL_NAME_TEMPLATES = {MART: "mart_{}", CLEANSED: "{}_job", REPORT: "report_{}"}


def write_reference_staging(data_dir, output_dir):
    """Write staging tables using the pure-Python reference parser and return their directory."""
    staged_tables = {
        entity.table: [
            {**row, "scraped_at": row["delivered_at"]}
            for row in plain_csv.read_staged_rows(data_dir, entity.name)
            if row["market"] is not None
            or "market" not in INPUT_SCHEMAS[entity.table].names
        ]
        for entity in ENTITIES.values()
    }
    return write_tables(output_dir, **staged_tables)


def compute_expected_counts(data_dir, output_dir):
    """Return each published object's expected row count by running its reference SQL."""
    staged_dir = write_reference_staging(data_dir, output_dir)
    reference_sql = load_reference_sql()
    reference_sql["mart_cities"] = "VALUES ('Austin'), ('Boston'), ('LA')"
    return [
        (
            layer,
            name,
            len(
                run_sql(
                    staged_dir, reference_sql[SQL_NAME_TEMPLATES[layer].format(name)]
                )
            ),
        )
        for layer, names in refresh.PUBLISHED_OBJECTS.items()
        for name in names
    ]


def list_parquet_files(root: Path) -> set[Path]:
    return {file.relative_to(root) for file in root.rglob("*.parquet")}


def test_refresh_row_counts_match_reference_sql(spark, sample_dir, tmp_path):
    result_df = refresh.run_warehouse_refresh(spark, sample_dir)
    assert_same_rows(result_df, compute_expected_counts(sample_dir, tmp_path))


def test_refresh_resumes_and_rebuilds_only_stale_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    deliveries_df = read_table(spark, odd_dir, "csv_deliveries")
    landing_dir = land_deliveries(deliveries_df, f"{tmp_path}/landing")
    root = tmp_path / "a warehouse"
    expected = compute_expected_counts(odd_dir, tmp_path / "expected")

    def raise_interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "cleanse", raise_interrupt)
        refresh.refresh_warehouse(Warehouse(spark, str(root), "stopped"), landing_dir)
    files_before_resume = list_parquet_files(root)

    # A different prefix simulates a new session: none of the tables are registered in the catalog.
    resumed_warehouse = Warehouse(spark, str(root), "resumed")
    assert_same_rows(
        refresh.refresh_warehouse(resumed_warehouse, landing_dir), expected
    )
    files_after_resume = list_parquet_files(root)
    assert {file.parts[0] for file in files_after_resume ^ files_before_resume} == {
        CLEANSED
    }
    assert all(
        check.passed
        for check in resumed_warehouse.read(CLEANSED, "key_checks").collect()
    )

    redelivered_df = deliveries_df.filter("entity = 'rental'").withColumn(
        "file_id", col("file_id") + 100
    )
    land_deliveries(deliveries_df.unionByName(redelivered_df), landing_dir)
    assert_same_rows(
        refresh.refresh_warehouse(resumed_warehouse, landing_dir), expected
    )
    assert {
        file.parts[1] for file in list_parquet_files(root) ^ files_after_resume
    } == {"rent_series", "longrent"}

    def fail_while_writing(warehouse, staged, name):
        warehouse.save(
            MART, name, warehouse.read(MART, name).filter("raise_error('full') IS NULL")
        )

    land_deliveries(
        deliveries_df.withColumn("file_id", col("file_id") + 200), landing_dir
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="full"):
        patch.setattr(refresh, "build_mart_table", fail_while_writing)
        refresh.refresh_warehouse(resumed_warehouse, landing_dir)
    assert_same_rows(refresh.count_published_rows(resumed_warehouse), expected)
    refresh.open_warehouse(
        reopened_warehouse := Warehouse(spark, str(root), "reopened")
    )
    assert_same_rows(refresh.count_published_rows(reopened_warehouse), expected)
    assert len(reopened_warehouse.superseded_folders(MART, "longrent")) == 1


def test_incremental_load_reads_only_new_files_after_interruption(
    spark, warehouse, recorded, monkeypatch
):
    def land_review_files(*file_ids):
        files = [
            dict(file_id=n, entity="reviews", content=f"listing_id\n{n}")
            for n in file_ids
        ]
        return land_deliveries(
            table(spark, "csv_deliveries", files), warehouse.folder("landing")
        )

    def load_reviews(landing_dir):
        return staging.load_entity(warehouse, landing_dir, ENTITIES["reviews"]).select(
            "listing_id"
        )

    load_reviews(land_review_files(*range(5)))
    for file in Path(warehouse.folder("landing").removeprefix("file:")).rglob("*.csv"):
        file.write_text("listing_id\n-1")
    interrupt_next_call(monkeypatch, staging, "write_staged", afterwards=True)
    with pytest.raises(InterruptedError):
        load_reviews(landing_dir := land_review_files(5))
    with recorded() as activity:
        loaded_df = load_reviews(landing_dir)
    assert_same_rows(loaded_df, [(n,) for n in range(6)])
    # Reads: six file names, five ledger rows and one file. Writes: that file's header and record.
    assert (activity.rows_read, activity.rows_written) == (6 + 5 + 1, 2)


def test_refresh_raises_on_missing_landing_directory(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_warehouse(warehouse, f"{tmp_path}/missing")


def test_key_checks_fail_on_duplicates_and_orphans(spark, warehouse):
    key_schema = "host_id bigint, listing_id bigint"
    warehouse.save(
        CLEANSED,
        "apartment",
        spark.createDataFrame([(1, 1), (1, 1), (2, 5)], key_schema),
    )
    warehouse.save(
        CLEANSED, "host", spark.createDataFrame([(1,), (None,)], "host_id bigint")
    )
    assert_same_rows(
        check_cleansed_tables(warehouse),
        [
            ("apartment_primary_key", 3, 1, False),
            ("host_primary_key", 2, 0, True),
            ("apartment_host_foreign_key", 3, 1, False),
        ],
    )
