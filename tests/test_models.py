import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rentmart.models.forecast import forecast_rent
from rentmart.models.predictions import predict_prices, predict_sold_out
from rentmart.models.price_factors import run_price_drivers
from rentmart.models.price_index import (
    compute_nightly_price_index,
    run_nightly_price_index,
)
from rentmart.models.relisting import match_relisted_homes, find_relisting_links
from rentmart.models.segments import cluster_hosts
from rentmart.operators.reshape import conform
from rentmart.plans.mart import compute_mart_table
from rentmart.registry import discover_queries, load_reference_sql
from rentmart.schemas import LISTINGS_SCHEMA
from rentmart.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    parse_utc_timestamp,
    collect_rows,
    run_sql,
    table,
)

MODELS = [
    name for name, query in discover_queries().items() if ".models." in query.__module__
]


@pytest.fixture
def listings(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "listings")


def overwrite_holdout_values(listings, column, value):
    return listings.withColumn(
        column, when(col("id") % 5 == 0, value).otherwise(col(column))
    )


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_price_coefficients_match_reference_ridge_regression(spark, data_dir):
    current_listings = run_sql(
        data_dir, load_reference_sql()["current_listings"]
    ).to_pandas()
    valid_listings = current_listings.query(
        "price > 0 and minimum_nights >= 1 and number_of_reviews >= 0"
    )
    expected = []
    for market, group in valid_listings.dropna(subset="availability_365").groupby(
        "market"
    ):
        features = pd.DataFrame(
            {
                "intercept": 1,
                "private_room": group.room_type == "Private room",
                "shared_room": group.room_type == "Shared room",
                "hotel_room": group.room_type == "Hotel room",
                "log_minimum_nights": np.log(group.minimum_nights),
                "log_reviews": np.log(1 + group.number_of_reviews),
                "availability": group.availability_365 / 365,
            },
            dtype=float,
        )
        ridge_design = np.vstack([features, np.eye(7)[1:]])
        coefficients = np.linalg.lstsq(
            ridge_design, np.r_[np.log(group.price), np.zeros(6)]
        )[0]
        expected += [
            (market, term, value, len(group))
            for term, value in zip(features, coefficients)
        ]
    assert_same_rows(run_price_drivers(spark, data_dir), expected)


def test_price_index_matches_reference_fixed_effects_regression(spark, data_dir):
    monthly_log_prices = run_sql(
        data_dir,
        """SELECT market, listing_id, date_trunc('month', date)::DATE AS month, ln(avg(price)) AS y
           FROM listing_calendar
           WHERE listing_id IS NOT NULL AND date IS NOT NULL AND price > 0 GROUP BY ALL""",
    ).to_pandas()
    expected = []
    for market, group in monthly_log_prices.groupby("market"):
        month_dummies = pd.get_dummies(group.month, dtype=float)
        design = np.hstack(
            [month_dummies.iloc[:, 1:], pd.get_dummies(group.listing_id, dtype=float)]
        )
        effects = np.r_[0, np.linalg.lstsq(design, group.y)[0]]
        expected += [
            (market, month, int(month_dummies[month].sum()), 100 * np.exp(effect))
            for month, effect in zip(month_dummies, effects)
        ]
    assert_same_rows(run_nightly_price_index(spark, data_dir), expected)


def test_price_index_covers_only_months_connected_to_base_month(spark):
    prices = [
        (1, 1, 10.0),
        (1, 2, 20.0),
        (2, 2, 500.0),
        (2, 4, 250.0),
        (3, 3, 7.0),
        (3, 5, 8.0),
    ]
    rows = [
        dict(listing_id=i, date=day(f"2020-0{m}-09"), price=p) for i, m, p in prices
    ]
    other_market_row = dict(
        listing_id=1, date=day("2020-08-01"), price=1.0, market="LA"
    )
    index = compute_nightly_price_index(
        table(spark, "listing_calendar", [*rows, other_market_row])
    )
    assert_same_rows(
        index.select(F.month("month_start"), "price_index"),
        [(1, 100.0), (2, 200.0), (3, None), (4, 100.0), (5, None), (8, 100.0)],
    )


def test_price_model_beats_mean_baseline_without_holdout_leakage(listings):
    predictions = predict_prices(listings).orderBy("listing_id").toPandas()
    priced = predictions[predictions.price > 0]
    holdout = priced[priced.held_out]
    baseline = np.log(priced[~priced.held_out].price).mean()
    log_mae = np.abs(np.log(holdout.predicted_price / holdout.price)).mean()
    assert log_mae <= 0.85 * np.abs(np.log(holdout.price) - baseline).mean()

    perturbed_predictions = predict_prices(
        overwrite_holdout_values(listings, "price", col("price") * 9)
    )
    refit_prices = (
        perturbed_predictions.orderBy("listing_id").toPandas().predicted_price
    )
    assert np.allclose(refit_prices, predictions.predicted_price)


def test_sold_out_model_meets_auc_threshold_without_holdout_leakage(listings):
    predictions = predict_sold_out(listings).orderBy("listing_id").toPandas()
    holdout = predictions[predictions.held_out]
    positive_scores, negative_scores = (
        holdout.probability[holdout.sold_out.eq(v)].to_numpy() for v in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.65

    perturbed_predictions = predict_sold_out(
        overwrite_holdout_values(listings, "availability_365", 0)
    )
    assert np.allclose(
        perturbed_predictions.orderBy("listing_id").toPandas().probability,
        predictions.probability,
    )


def test_warns_when_fit_does_not_converge(listings):
    with pytest.warns(UserWarning, match="didn't converge"):
        predict_sold_out(listings, max_iterations=1)


def test_all_edge_case_listings_get_predictions(spark, odd_dir):
    edge_cases = read_table(spark, odd_dir, "listings")
    prices = predict_prices(edge_cases).toPandas()
    probabilities = predict_sold_out(edge_cases).toPandas()
    assert (
        len(prices)
        == len(probabilities)
        == edge_cases.select("id").dropna().distinct().count()
    )
    assert prices.predicted_price.between(9.99, 7000).all()
    assert probabilities.probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("ids", "price", "chance"), [([5, 10], None, None), ([5, 1], 80.0, 1.0)]
)
def test_predictions_with_zero_or_one_training_row(spark, ids, price, chance):
    listings_df = table(
        spark, "listings", [dict(id=i, price=80.0, availability_365=0) for i in ids]
    )
    assert (
        collect_rows(predict_prices(listings_df).select("predicted_price"))
        == [(price,)] * 2
    )
    assert (
        collect_rows(predict_sold_out(listings_df).select("probability"))
        == [(chance,)] * 2
    )


def test_forecast_beats_naive_baseline_without_future_leakage(spark, data_root):
    rents = compute_mart_table(spark, f"{data_root}/sf0.01", "longrent")
    is_before_cutoff = col("date") < day("2020-07-01")
    history = rents.where(is_before_cutoff & (col("rental") > 0)).toPandas()
    monthly_rents = history.groupby(["city", "date"]).rental.mean().groupby("city")
    forecasts = forecast_rent(rents).toPandas()
    assert len(forecasts) == 12 * (monthly_rents.size() >= 12).sum()

    def compute_mape(predicted):
        return (predicted / forecasts.actual_rent - 1).abs().mean()

    assert compute_mape(forecasts.forecast_rent) <= 0.9 * compute_mape(
        forecasts.city.map(monthly_rents.last())
    )
    perturbed_rents = rents.withColumn(
        "rental", when(is_before_cutoff, col("rental")).otherwise(1.0)
    )
    assert_same_rows(
        *[
            forecast_rent(series).drop("actual_rent")
            for series in (perturbed_rents, rents)
        ]
    )


def test_edge_case_rents_produce_finite_forecasts(spark, odd_dir):
    forecasts = forecast_rent(compute_mart_table(spark, odd_dir, "longrent")).toPandas()
    assert len(forecasts) and forecasts.forecast_rent.between(500, 2500).all()


def test_host_clusters_are_compact_and_converged(listings):
    hosts = cluster_hosts(listings).toPandas()
    features = np.log(hosts[["listings", "avg_price", "avg_minimum_nights"]])
    features = features.assign(availability=hosts.avg_availability)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(hosts.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == hosts.segment).mean() >= 0.95
    assert (
        squared_distances[hosts.index, hosts.segment].sum()
        <= 0.55 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_identical_hosts_share_a_segment(spark, kinds):
    shared_fields = dict(price=0.1, minimum_nights=3)
    rows = [
        dict(id=i, host_id=i, availability_365=i % kinds, **shared_fields)
        for i in range(3 * kinds)
    ]
    sizes = cluster_hosts(table(spark, "listings", rows)).groupBy("segment").count()
    assert_same_rows(sizes, [(segment, 3) for segment in range(kinds)])


def test_price_model_accuracy_with_high_cardinality_city(spark):
    # Generate four listings in each of 30,000 cities, with price levels varying by up to 20x.
    log_price_offset = (
        "pmod(xxhash64(id div 4), 3000) / 1000 + pmod(xxhash64(id), 100) / 1000"
    )
    columns = [
        "id",
        "string(id div 4) AS city",
        f"50 * exp({log_price_offset}) AS price",
    ]
    listings_df = spark.range(120_000).selectExpr(*columns)
    holdout = (
        predict_prices(conform(listings_df, LISTINGS_SCHEMA))
        .where("held_out")
        .toPandas()
    )
    log_prices = np.log(holdout.price)
    log_mae = (np.log(holdout.predicted_price) - log_prices).abs().mean()
    assert log_mae < 0.55 * (log_prices - log_prices.mean()).abs().mean()


def make_listing_snapshot(listing_id, name, month, **overrides):
    """Return a synthetic listing snapshot scraped on the first day of the given month in 2020."""
    defaults = dict(
        host_id=1, room_type="Entire home", latitude=30.2499, longitude=-97.75
    )
    fields = dict(
        id=listing_id, name=name, scraped_at=parse_utc_timestamp(f"2020-{month:02}-01")
    )
    return defaults | fields | overrides


def test_matches_relisted_homes_without_false_positives(spark):
    title = "Sunny loft with roof terrace"
    long_title = " ".join(f"w{n}" for n in range(3000))
    # Each case is (earlier title, later title, overrides for the later listing, should match).
    cases = [
        (
            title,
            "SUNNY LOFT, roof terrace",
            dict(latitude=30.2508, room_type=" entire home"),
            True,
        ),
        (title, f"Just painted: {title}", {}, True),
        (title, "Suny loft with roof terrace", {}, True),
        (title, "Sunny loft with roof deck", {}, True),
        ("Sunny loft", "Suny loft", {}, True),
        (title, title, dict(host_id=2), True),
        (f"{long_title} east", f"{long_title} west", {}, True),
        ("Sunny loft", "Sunny cellar", {}, False),
        (title, "Quiet barn with roof terrace", {}, False),
        (title, title, dict(latitude=30.26), False),
        (title, title, dict(room_type="Private room"), False),
        (title, f"New! {title}", dict(host_id=3), False),
        (title, title, dict(latitude=None), False),
        (title, title, dict(scraped_at=parse_utc_timestamp("2020-02-01")), False),
        (None, "", {}, False),
        ("Cosy room", "Cosy room", dict(host_id=5), False),
    ]
    rows = [make_listing_snapshot(None, title, 1)]
    expected = []
    for n, (earlier_title, later_title, overrides, is_match) in enumerate(
        cases, start=1
    ):
        rows += [
            make_listing_snapshot(n, earlier_title, month, longitude=n)
            for month in (1, 3, 3)
        ]
        rows.append(make_listing_snapshot(-n, later_title, 6, longitude=n, **overrides))
        expected += [
            (n, n, 1 + is_match, False),
            (-n, n if is_match else -n, 1 + is_match, is_match),
        ]
    assert_same_rows(match_relisted_homes(table(spark, "listings", rows)), expected)


def test_concurrently_active_listings_are_not_merged(spark, recorded):
    full_year_rows = [
        make_listing_snapshot(n, "Studio", month)
        for n in range(50)
        for month in (1, 12)
    ]
    single_month_rows = [
        make_listing_snapshot(n, "Studio", 1 + n % 3, host_id=2)
        for n in range(1000, 7000)
    ]
    with recorded() as metrics:
        homes = match_relisted_homes(
            table(spark, "listings", full_year_rows + single_month_rows)
        )
        sizes = collect_rows(
            homes.where("NOT is_relisting").groupBy("home_listings").count()
        )
    assert_same_rows(sizes, [(1, 50), (3, 2000)])
    assert metrics.largest_task < 20 * len(single_month_rows)


def test_relisting_links_prefer_most_similar_title_then_retry_unmatched(spark):
    titles_by_building = [
        ["Sunny loft", "Quiet loft", "Suny loft"],
        [f"{name} loft roof terrace" for name in ("Sunny", "Quiet", "Suny")],
        [f"{name} loft roof terrace" for name in ("Sunny", "Quiet", "Suny", "Sunnier")],
    ]
    rows = [
        make_listing_snapshot(10 * n + unit, title, month, longitude=n)
        for n, titles in enumerate(titles_by_building, start=1)
        for unit, (title, snapshot_months) in enumerate(
            zip(titles, [(1, 3), (1, 4), (6, 9), (5, 9)])
        )
        for month in snapshot_months
    ]
    links = find_relisting_links(table(spark, "listings", rows)).drop("similarity")
    assert_same_rows(links, [(12, 10), (22, 20), (32, 30), (33, 31)])


def test_relistings_with_added_unit_numbers_match_one_to_one(spark, recorded):
    rows = [
        make_listing_snapshot(n, "Tower studio downtown", 1 + n % 3)
        for n in range(1000, 1400)
    ]
    rows += [
        make_listing_snapshot(n, "Tower studio downtown", 1) for n in range(1000, 1400)
    ]
    rows += [
        make_listing_snapshot(n, f"Tower studio downtown {n}", 6)
        for n in range(3400, 3800)
    ]
    with recorded() as metrics:
        links = collect_rows(find_relisting_links(table(spark, "listings", rows)))
    assert sorted(later_id for later_id, _, _ in links) == list(range(3400, 3800))
    assert sorted(earlier_id for _, earlier_id, _ in links) == list(range(1000, 1400))
    assert metrics.largest_task < 400 * 400


def test_precision_and_recall_on_synthetic_relistings(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioubdgklmnprst", k=6)) for _ in range(60)]
    rewrites = [
        lambda tokens: [word.upper() for word in tokens],
        lambda tokens: ["new", *tokens],
        lambda tokens: [tokens[0][:-1], *tokens[1:]],
        lambda tokens: [*tokens[:-1], rng.choice(words)],
        lambda tokens: tokens[::-1],
    ]
    rows = []
    for n in range(1, 1001):
        title_tokens = rng.sample(words, 5)
        fields = dict(host_id=n % 40, longitude=n % 20 / 100)
        rows.append(
            make_listing_snapshot(
                n, " ".join(title_tokens), rng.randint(1, 6), **fields
            )
        )
        if n <= 300:
            jittered_fields = dict(
                fields, latitude=30.2499 + rng.uniform(-0.001, 0.001)
            )
            rewritten_title = " ".join(rng.choice(rewrites)(title_tokens))
            rows.append(
                make_listing_snapshot(
                    -n, rewritten_title, rng.randint(7, 12), **jittered_fields
                )
            )
    links = collect_rows(find_relisting_links(table(spark, "listings", rows)))
    true_positives = sum(later_id == -earlier_id for later_id, earlier_id, _ in links)
    assert true_positives >= 0.98 * len(links) and true_positives >= 0.98 * 300
