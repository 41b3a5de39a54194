"""Check that incremental reads and writes scale with the batch size, not the table size."""

import pytest

from rentmart.operators.reshape import conform
from rentmart.plans.incremental import (
    CleansedApartments,
    CurrentListings,
    NightlyCalendar,
)
from rentmart.schemas import INPUT_SCHEMAS
from rentmart.sources.tables import stream_table
from rentmart.streaming.calendar import MartCalendarStream, VacantNightsStream
from rentmart.streaming.reviews import ReviewActivityStream

STORED, BATCH = 20_000, 20


def generate_snapshots(spark, table_name, count, month):
    """Generate rows for ``count`` listings, spread evenly over the full table's id range."""
    df = spark.range(0, STORED, STORED // count).selectExpr(
        "id",
        "id AS listing_id",
        "'Austin' AS market",
        f"{month} AS maximum_nights",
        f"{month} = 1 AS available",
        "date_add(DATE '2020-01-01', int(id % 3000)) AS date",
        f"TIMESTAMP '2020-{month}-01' AS scraped_at",
    )
    return conform(df, INPUT_SCHEMAS[table_name])


def make_upsert_setup(job_class, table_names, **options):
    def setup(spark, path):
        job = job_class(spark, path)
        return lambda *batch_args: job.apply(
            *[generate_snapshots(spark, n, *batch_args) for n in table_names], **options
        )

    return setup


def streaming(job_class, table_name, static_tables=()):
    def setup(spark, path):
        job = job_class(
            spark,
            f"{path}/job",
            *[generate_snapshots(spark, n, BATCH, 1) for n in static_tables],
        )

        def run_batch(*batch_args):
            generate_snapshots(spark, table_name, *batch_args).write.parquet(
                f"{path}/{table_name}.parquet", mode="append"
            )
            job.start(stream_table(spark, path, table_name)).awaitTermination()

        return run_batch

    return setup


JOBS = {
    "listings": make_upsert_setup(CurrentListings, ["listings"]),
    "nights": make_upsert_setup(
        NightlyCalendar, ["listing_calendar"], as_of="scraped_at"
    ),
    "apartments": make_upsert_setup(
        CleansedApartments, ["listings", "listing_calendar"]
    ),
    "mart_calendar": streaming(MartCalendarStream, "listing_calendar"),
    "vacant_nights": streaming(VacantNightsStream, "listing_calendar", ["listings"]),
    "review_activity": streaming(ReviewActivityStream, "listing_reviews"),
}


@pytest.mark.parametrize("name", JOBS)
def test_io_is_proportional_to_batch_size(spark, recorded, tmp_path, name):
    run_batch = JOBS[name](spark, str(tmp_path))
    run_batch(STORED, 1)
    with recorded() as metrics:
        run_batch(BATCH, 2)
    assert BATCH <= metrics.rows_read <= 6 * BATCH
    assert 0 < metrics.rows_written <= 3 * BATCH
