"""Tests that compare sketch-based approximate queries with exact results."""

from bisect import bisect_left, bisect_right

from rentmart.plans.pricing import run_approx_price_quantiles
from rentmart.plans.supply import estimate_active_listings, run_approx_active_listings
from tests.support import collect_rows, run_sql


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT market, date_trunc('month', date)::DATE, list(price ORDER BY price)
           FROM listing_calendar WHERE date IS NOT NULL AND price > 0 GROUP BY ALL""",
    )
    prices_by_group = {
        (market, month): prices for market, month, prices in collect_rows(exact)
    }
    actual = collect_rows(run_approx_price_quantiles(spark, data_dir))
    assert len(actual) == len(prices_by_group)
    for market, month, count, *estimates in actual:
        prices = prices_by_group[market, month]
        assert count == len(prices)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (q + 0.001) * count + 1
            assert bisect_right(prices, estimate) >= (q - 0.001) * count - 1


def test_approx_active_listing_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT market, grain, date_trunc(grain, date)::DATE, count(*), count(DISTINCT listing_id)
           FROM listing_calendar, unnest(['day', 'month', 'year']) grains(grain)
           WHERE available AND listing_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL""",
    )
    actual = sorted(collect_rows(run_approx_active_listings(spark, data_dir)))
    for (*fields, estimate), (*expected_fields, exact_count) in zip(
        actual, sorted(collect_rows(exact)), strict=True
    ):
        assert fields == expected_fields
        assert abs(estimate - exact_count) <= max(2, 0.03 * exact_count)


def test_sketch_accuracy_with_high_cardinality_and_overlapping_days(spark):
    calendar = spark.range(300_000).selectExpr(
        "'LA' AS market",
        "id * 7919 AS listing_id",
        "true AS available",
        "explode(array(DATE '2020-01-31', date_add(DATE '2020-02-01', int(id % 3)))) AS date",
    )
    actual = estimate_active_listings(calendar).collect()
    assert len(actual) == 4 + 2 + 1
    for row in actual:
        assert abs(row.listings / min(row.available_rows, 300_000) - 1) <= 0.03
