import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from rentmart.operators import joins
from rentmart.plans import incremental
from rentmart.schemas import BIGINT, MARKETS, build_schema
from rentmart.sources import versioned
from rentmart.sources.filesystem import Folder
from rentmart.sources.versioned import KeyedTable, VersionedTable, partition_by_hash
from tests import plain_csv
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    collect_rows,
    override_spark_conf,
    interrupt_next_call,
    table,
)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_shuffled_batches(spark, table_name, num_batches):
    rows = generate_edge_case_tables()[table_name]
    random.Random(4).shuffle(rows)
    return [
        table(spark, table_name, rows[start::num_batches])
        for start in range(num_batches)
    ]


@pytest.fixture
def numbers(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), build_schema(id=BIGINT), partition_by_hash("id", 2)
    )


def test_failed_write_leaves_table_unchanged(spark, numbers):
    numbers.append(spark.range(3))
    failing_expr = when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        numbers.replace(spark.range(100).select(failing_expr.alias("id")))
    assert_same_rows(numbers.read(), [(0,), (1,), (2,)])


def test_reopening_table_with_different_bucket_count_raises(spark, numbers):
    numbers.append(spark.range(3))
    with pytest.raises(ValueError, match="id in 2 buckets"):
        VersionedTable(spark, numbers.path, numbers.schema, partition_by_hash("id", 3))


def test_append_is_idempotent_per_batch_id(spark, numbers):
    for _ in range(2):
        assert numbers.append(spark.range(3), batch_id=0).count() == 3
    assert numbers.read().count() == 3


def test_appended_files_are_compacted(spark, numbers, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 3)
    for _ in range(3):
        numbers.append(spark.range(1))
    assert collect_rows(numbers.read()) == [(0,)] * 3
    assert len(numbers.read().inputFiles()) == 1
    assert len(numbers.superseded_folders()) == 3


def test_upserts_supersede_older_rows_before_and_after_compaction(spark, tmp_path):
    schema = build_schema(id=BIGINT, value=BIGINT)
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    expected = {}
    for ids, value in [
        (range(5000), 9),
        ([None, 1], 8),
        ([1, 2], 7),
        (range(2, 9000), None),
    ]:
        keyed_table.upsert(spark.createDataFrame([(id_, value) for id_ in ids], schema))
        expected |= dict.fromkeys(ids, value)
        assert_same_rows(keyed_table.read(), list(expected.items()))
        assert bool(keyed_table.superseded_folders()) == (value is None)


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), build_schema(id=BIGINT, value=BIGINT), ["id"]
    )
    base_files = set(
        keyed_table.upsert(
            spark.range(50_000).selectExpr("id", "-1 AS value")
        ).inputFiles()
    )
    for value in range(7):
        keyed_table.upsert(
            spark.range(1).selectExpr(f"{value % 2} AS id", f"{value} AS value")
        )
    assert (
        base_files < set(keyed_table.read().inputFiles())
        and len(keyed_table.read().inputFiles()) < len(base_files) + 4
    )
    assert_same_rows(keyed_table.read().filter("id < 3"), [(0, 6), (1, 5), (2, -1)])


def test_listing_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    current_listings = incremental.CurrentListings(spark, str(tmp_path))
    first, second, third = make_shuffled_batches(spark, "listings", 3)
    current_listings.apply(first)
    rows_before = collect_rows(current_listings.table.read())

    interrupt_next_call(monkeypatch, Folder, "add_text")
    with pytest.raises(InterruptedError):
        current_listings.apply(second)
    assert_same_rows(current_listings.table.read(), rows_before)

    for batch in (third, second, first):
        current_listings.apply(batch)
    assert_matches_sql(current_listings.table.read(), "upsert_listings", odd_dir)


def test_apartment_merge_handles_interruption_and_replayed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    listing_batches = make_shuffled_batches(spark, "listings", 2)
    calendar_batches = make_shuffled_batches(spark, "listing_calendar", 2)
    apartments = incremental.CleansedApartments(spark, str(tmp_path))
    apartments.apply(listing_batches[0].limit(0), calendar_batches[0])
    apartments.apply(listing_batches[0], calendar_batches[0])

    interrupt_next_call(monkeypatch, apartments.table, "upsert")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        apartments.apply(listing_batches[1], calendar_batches[1])
    resumed = incremental.CleansedApartments(spark, str(tmp_path))
    resumed.apply(listing_batches[1], calendar_batches[1])
    assert_matches_sql(resumed.table.read(), "incremental_apartment_merge", odd_dir)


def test_calendar_upsert_keeps_latest_row_per_listing_and_date(spark, data_dir):
    value_columns = ("available", "price", "minimum_nights", "maximum_nights")
    scraped_rows = read_table_rows(data_dir, "listing_calendar")
    rows = [
        {**row, "as_of": row.get("scraped_at") or row["delivered_at"]}
        for row in scraped_rows + plain_csv.read_staged_rows(data_dir, "calendar")
        if row["listing_id"] is not None and row["date"]
    ]
    rows.sort(
        key=lambda row: [
            (row[c] is not None, row[c]) for c in ("as_of", *value_columns)
        ]
    )
    latest_by_key = {(row["listing_id"], row["date"]): row for row in rows}
    assert_same_rows(
        incremental.run_upsert_calendar_deliveries(spark, data_dir),
        [
            (*key, *map(row.get, value_columns), row["as_of"])
            for key, row in latest_by_key.items()
        ],
    )


def test_calendar_upsert_writes_only_dates_in_batch(spark, tmp_path):
    calendar = incremental.NightlyCalendar(spark, str(tmp_path))
    may, june = (
        dict(listing_id=1, date=day(f"2020-{m}-15"), price=1.0) for m in ("05", "06")
    )
    calendar.apply(table(spark, "listing_calendar", [may, june]), "scraped_at")
    files_before = set(calendar.table.read().inputFiles())
    calendar.apply(
        table(spark, "listing_calendar", [{**june, "price": 2.0}]), "scraped_at"
    )
    new_files = set(calendar.table.read().inputFiles()) - files_before
    assert collect_rows(spark.read.parquet(*new_files).select("date")) == [
        (june["date"],)
    ]
    assert_same_rows(calendar.table.read().select("price"), [(1.0,), (2.0,)])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_calendar_write_and_read_avoid_shuffling_one_row_per_night(
    spark, recorded, tmp_path, monkeypatch, broadcast_bytes
):
    def make_snapshot(num_rows, month):
        return spark.range(num_rows).selectExpr(
            "id div 200 AS listing_id",
            "date_add(DATE '2020-01-01', int(id % 200)) AS date",
            "id % 2 = 0 AS available",
            f"double(id * {month}) AS price",
            "id AS minimum_nights",
            "nullif(id % 3, 0) AS maximum_nights",
            f"TIMESTAMP '2020-{month}-01' AS as_of",
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    calendar = incremental.NightlyCalendar(spark, str(tmp_path))
    base_df = make_snapshot(20_000, 1)
    updates_df = make_snapshot(2_100, 2)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded() as write_metrics:
            calendar.apply(base_df, "as_of")
            calendar.apply(updates_df, "as_of")
        with recorded() as read_metrics:
            actual = collect_rows(calendar.table.read())
    assert_same_rows(actual, collect_rows(updates_df) + collect_rows(base_df)[2_100:])
    for metrics in (write_metrics, read_metrics):
        assert sum(map(sum, metrics.shuffled_per_task.values())) < 1_000


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_upsert_resolves_each_row_once(spark, tmp_path, monkeypatch, broadcast_bytes):
    def sum_by_key(df):
        return df.groupBy("id", "week").agg(F.sum("value").alias("value"))

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    schema = build_schema(id=BIGINT, week=BIGINT, value=BIGINT)
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["id", "week"], resolve=sum_by_key
    )
    unchanged = [(1, 2, 5), (None, 2, 5), (2, 1, 5)]
    updates = [(1, 1, 1), (None, None, 2)]
    keyed_table.upsert(spark.createDataFrame(unchanged + updates, schema))
    keyed_table.upsert(spark.createDataFrame([*updates, (3, 1, 7)], schema))
    assert_same_rows(
        keyed_table.read(), [*unchanged, (1, 1, 2), (None, None, 4), (3, 1, 7)]
    )


def test_rent_upsert_distinguishes_revisions_from_confirmations(spark, data_dir):
    def get_latest_rents(wide_rows):
        observations = [
            (row.get("delivered_at", 0), value, city, row["date"])
            for row in wide_rows
            for market in MARKETS
            for city in [market if row["city"] is None else row["city"]]
            if row["date"] and (value := row[market.lower()]) is not None
        ]
        return {(city, date): value for _, value, city, date in sorted(observations)}

    def classify_change(key):
        if key not in incoming or key not in existing:
            return "untouched" if key in existing else "inserted"
        return "confirmed" if existing[key] == incoming[key] else "revised"

    existing = get_latest_rents(read_table_rows(data_dir, "rent_series"))
    incoming = get_latest_rents(plain_csv.read_staged_rows(data_dir, "rental"))
    assert_same_rows(
        incremental.run_upsert_rent_revisions(spark, data_dir),
        [
            (*key, existing.get(key), value, classify_change(key))
            for key, value in (existing | incoming).items()
        ],
    )


@pytest.mark.parametrize("market", ["Boston", "Nowhere"])
def test_market_refresh_overwrites_partition_from_delivered_files(
    spark, data_dir, market
):
    def get_distinct_availability(rows):
        columns = ("market", "listing_id", "date", "available")
        return {
            tuple(row[c] for c in columns)
            for row in rows
            if row["listing_id"] is not None
        }

    incoming = {
        row
        for row in get_distinct_availability(
            plain_csv.read_staged_rows(data_dir, "calendar")
        )
        if row[0] == market
    }
    existing = get_distinct_availability(read_table_rows(data_dir, "listing_calendar"))
    unchanged = {row for row in existing if row[0] != market or not incoming}
    refreshed = incremental.run_refresh_market_calendar(spark, data_dir, market)
    assert_same_rows(refreshed, [*unchanged, *incoming])


def test_market_refresh_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_calendar(listing_id, *markets):
        rows = [dict(listing_id=listing_id, market=market) for market in markets]
        return table(spark, "listing_calendar", rows)

    calendars = incremental.MarketCalendars(spark, str(tmp_path))
    calendars.apply(make_calendar(1, "", "LA", "la"))
    files_before = set(calendars.table.read().inputFiles())
    for _ in range(2):
        calendars.apply(make_calendar(2, "LA").unionByName(make_calendar(None, "la")))
    refreshed = calendars.table.read()
    assert len(files_before & set(refreshed.inputFiles())) == 2
    assert_same_rows(
        refreshed.select("market", "listing_id"), [("", 1), ("LA", 2), ("la", 1)]
    )
