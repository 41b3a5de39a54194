import json

import pytest
from pyspark.sql.functions import lit

from rentmart.plans.cleansing import (
    APARTMENT_JOB,
    cleanse,
    merge_apartments,
    merge_hosts,
)
from rentmart.plans.mart import store_mart_table
from rentmart.schemas import CLEANSED_APARTMENT_SCHEMA, CLEANSED_HOST_SCHEMA
from rentmart.sources.warehouse import CLEANSED, MART, save_table
from tests.support import assert_same_rows, day, get_physical_plan, collect_rows

NUMERIC_SCHEMA = (
    "host_id bigint, listing_id bigint, price double, minimum_nights bigint, maximum_nights bigint,"
    " availability_365 bigint, number_of_reviews bigint, reviews_per_month double"
)
DEFAULT_ATTRIBUTES = {
    "name": "n",
    "room_type": "r",
    "city": "c",
    "last_review": day("2020-01-01"),
}


def apartments(spark, rows):
    default_columns = {
        column: lit(value) for column, value in DEFAULT_ATTRIBUTES.items()
    }
    return spark.createDataFrame(rows, NUMERIC_SCHEMA).withColumns(default_columns)


def test_apartment_merge_rules(spark):
    rows = [
        (1, 10, 100.0, 2, 30, 200, 5, 1.0),
        (1, 10, 200.0, 1, 60, 200, 5, 2.0),
        (1, 11, None, 3, None, 50, None, None),
        (1, 11, 80.0, None, None, 20, None, None),
        (2, 12, 90.0, 400, 1125, 0, 1, 0.5),
        (2, 13, None, None, 7, 10, 2, None),
        (3, 14, 70.0, 1, 7, None, 0, None),
        (None, 10, 60.0, 1, 5, 9, 3, 0.25),
    ]
    assert_same_rows(
        merge_apartments(apartments(spark, rows)).drop(*DEFAULT_ATTRIBUTES),
        [
            (1, 10, 150.0, 1, 60, 400, 10, 1.5),
            (1, 11, 80.0, 3, 0, 20, 0, None),
            (2, 12, 90.0, 365, 1125, 0, 1, 0.5),
            (2, 13, None, 365, 7, 0, 2, None),
            (3, 14, 70.0, 1, 7, 0, 0, None),
            (None, 10, 60.0, 1, 5, 9, 3, 0.25),
        ],
    )


def test_host_merge_rules(spark):
    hosts = spark.createDataFrame(
        [(1, "a", 2), (1, "a", 2), (2, "b", None)], CLEANSED_HOST_SCHEMA
    )
    assert_same_rows(merge_hosts(hosts), [(1, "a", 4), (2, "b", 0)])


def test_merge_uses_partial_aggregation_and_single_shuffle(spark):
    plan = get_physical_plan(
        merge_apartments(apartments(spark, [(1, 1, 1.0, 1, 1, 1, 1, 1.0)]))
    )
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan and "collect_list" not in plan


@pytest.mark.parametrize("limit", [None, 7])
def test_each_run_dumps_stages_and_overwrites_target_table(
    spark, warehouse, odd_dir, tmp_path, limit
):
    source_count = store_mart_table(warehouse, odd_dir, "apartment").count()
    source = warehouse.table(MART, "apartment")
    target = warehouse.table(MART, "merged")
    for _ in range(2):
        merged = APARTMENT_JOB.run(spark, source, target, limit, str(tmp_path))
    assert merged.schema == CLEANSED_APARTMENT_SCHEMA

    run_dirs = list(tmp_path.iterdir())
    raw_rows, grouped_rows, merged_rows = (
        [
            json.loads(line)
            for file in run_dirs[0].glob(f"{stage}/*.json")
            for line in file.open("rb")
        ]
        for stage in ("raw", "grouped", "merged")
    )
    assert len(run_dirs) == 2
    assert (
        len(raw_rows)
        == sum(len(group["records"]) for group in grouped_rows)
        == (limit or source_count)
    )
    assert len(grouped_rows) == len(merged_rows) == merged.count()
    assert all(
        len(row) == len(CLEANSED_APARTMENT_SCHEMA) for row in raw_rows + merged_rows
    )


def test_run_with_limit_does_not_modify_cleansed_table(warehouse, odd_dir):
    store_mart_table(warehouse, odd_dir, "host")
    full_result = collect_rows(cleanse(warehouse, "host"))
    assert cleanse(warehouse, "host", limit=3).count() < len(full_result)
    assert_same_rows(warehouse.read(CLEANSED, "host"), full_result)


def test_save_table_with_schema_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="listings_count"):
        save_table(
            spark.sql("SELECT 1 AS host_id, 'a' AS host_name"),
            "hosts",
            CLEANSED_HOST_SCHEMA,
        )
