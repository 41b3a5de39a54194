"""Streaming results must match batch results regardless of batching, input order or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentmart.plans.refresh import refresh_warehouse
from rentmart.plans.staging import load_staging
from rentmart.sources.landing import land_deliveries
from rentmart.sources.tables import read_table, stream_table
from rentmart.sources.warehouse import STAGING
from rentmart.streaming.calendar import MartCalendarStream, VacantNightsStream
from rentmart.streaming.hosts import HostStream
from rentmart.streaming.rents import RentIncreaseStream
from rentmart.streaming.reviews import ReviewActivityStream
from rentmart.streaming.staging import StagingStream, run_stream_staging_load
from tests import plain_csv
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    interrupt_next_call,
)
from tests.test_refresh import compute_expected_counts

# Query name -> (job class, source table, table attribute whose commit precedes a mid-batch failure).
JOBS = {
    "stream_mart_calendar": (MartCalendarStream, "listing_calendar", "table"),
    "stream_vacant_nights": (VacantNightsStream, "listing_calendar", "counts"),
    "stream_host_merge": (HostStream, "listings", "table"),
    "stream_rent_increase": (RentIncreaseStream, "rent_series", "years"),
    "stream_review_activity": (ReviewActivityStream, "listing_reviews", "weeks"),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_with_out_of_order_input_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_class, source_table, first_table_attr = JOBS[name]
    static_dfs = (
        [read_table(spark, odd_dir, "listings")]
        if job_class is VacantNightsStream
        else []
    )
    rows = generate_edge_case_tables()[source_table]
    random.Random(5).shuffle(rows)
    input_dir = tmp_path / f"{source_table}.parquet"
    input_dir.mkdir()

    def write_batch(batch_index):
        pq.write_table(
            build_arrow_table(source_table, rows[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )

    def create_job():
        return job_class(spark, f"{tmp_path}/job", *static_dfs)

    def run_job(job):
        job.start(
            stream_table(spark, str(tmp_path), source_table, files_per_batch=1)
        ).awaitTermination()
        return job.result()

    write_batch(0)
    post_batch_failure_job = create_job()
    interrupt_next_call(monkeypatch, post_batch_failure_job, "apply", afterwards=True)
    with pytest.raises(StreamingQueryException):
        run_job(post_batch_failure_job)
    run_job(create_job())

    write_batch(1)
    mid_batch_failure_job = create_job()
    interrupt_next_call(
        monkeypatch,
        getattr(mid_batch_failure_job, first_table_attr),
        "_commit",
        afterwards=True,
    )
    with pytest.raises(StreamingQueryException):
        run_job(mid_batch_failure_job)

    write_batch(2)
    assert_matches_sql(run_job(create_job()), name, odd_dir)


def test_load_ledger_includes_every_file(spark, data_dir):
    assert_same_rows(
        run_stream_staging_load(spark, data_dir), plain_csv.build_load_ledger(data_dir)
    )


def test_landed_files_are_staged_exactly_once_and_populate_mart(
    spark, warehouse, odd_dir, tmp_path, monkeypatch
):
    deliveries_df = read_table(spark, odd_dir, "csv_deliveries")
    landing_dir = warehouse.folder("landing")
    land_deliveries(deliveries_df.filter("file_id < 4"), landing_dir)
    interrupted_job = StagingStream(warehouse)
    interrupt_next_call(monkeypatch, interrupted_job, "apply_landed", afterwards=True)
    with pytest.raises(StreamingQueryException):
        interrupted_job.watch(landing_dir).awaitTermination()
    assert not warehouse.read(STAGING, "listings").isEmpty()
    assert_same_rows(
        interrupted_job.result(),
        [row for row in plain_csv.build_load_ledger(odd_dir) if row[0] < 4],
    )

    land_deliveries(deliveries_df, landing_dir)
    resumed_job = StagingStream(warehouse)
    resumed_job.watch(landing_dir).awaitTermination()
    assert_same_rows(resumed_job.result(), plain_csv.build_load_ledger(odd_dir))
    expected = [
        tuple(row.values()) for row in plain_csv.read_staged_rows(odd_dir, "listings")
    ]
    assert_same_rows(warehouse.read(STAGING, "listings"), expected)

    assert_same_rows(
        refresh_warehouse(warehouse, None), compute_expected_counts(odd_dir, tmp_path)
    )
    with pytest.raises(ValueError, match="fed by landing_stream"):
        load_staging(warehouse, landing_dir)
