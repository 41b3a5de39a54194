"""Verify that every query with reference SQL returns exactly the same results as that SQL."""

from functools import partial

import pytest

from rentmart.concurrency import run_concurrently
from rentmart.registry import discover_queries, load_reference_sql
from tests.support import assert_matches_sql, collect_rows

QUERIES = discover_queries()
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & load_reference_sql().keys()))
def test_query_matches_reference_sql(
    spark, recorded, name, sample_dir, odd_dir, empty_dir
):
    def check_query(data_dir):
        return assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with recorded() as activity:
        row_counts = run_concurrently(
            spark, [partial(check_query, d) for d in (sample_dir, odd_dir, empty_dir)]
        )
    assert any(row_counts)
    # Check every executed plan, including those that wrote the query's output tables.
    assert any("FileScan" in plan for plan in activity.plans)
    assert not [
        operator
        for plan in activity.plans
        for operator in UNSCALABLE_STEPS
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("report_city_room_price", ["city", "room_type"], False),
        ("report_value_to_price", ["city"], False),
        ("short_stay_price", ["city", "room_type"], False),
        ("long_stay_price", ["city", "room_type"], False),
        ("months_above_average", ["inventory_in_month"], False),
        ("medium_stay_monthly_price", ["avg_price"], True),
        ("yearly_value_vs_inventory", ["avg_home_value"], False),
        ("summer_rent_vs_nightly", ["lt_rent"], False),
    ],
)
def test_query_output_is_sorted(spark, odd_dir, name, columns, descending):
    sort_keys = collect_rows(QUERIES[name](spark, odd_dir).toArrow().select(columns))
    nulls_first_keys = [
        [(value is not None, value) for value in key] for key in sort_keys
    ]
    assert len(sort_keys) > 1
    assert nulls_first_keys == sorted(nulls_first_keys, reverse=descending)
