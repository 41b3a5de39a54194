"""Tests against hand-computed results, covering boundary values, ties and nulls."""

import math

from rentmart.plans import (
    comparisons,
    exploration,
    housing,
    occupancy,
    profiling,
    repairs,
    supply,
)
from rentmart.plans.reports import (
    long_stay_price,
    months_above_average,
    report,
    short_stay_price,
)
from tests.support import (
    assert_same_rows,
    day,
    parse_utc_timestamp,
    collect_rows,
    table,
)

COLUMN_PARSERS = {"date": day, "scraped_at": parse_utc_timestamp}
OFFER_SCHEMA = "city string, room_type string, price double"


def rows(spark, name, columns, *values):
    """Build an input table from tuples of the named columns, parsing date and timestamp strings."""
    return table(
        spark,
        name,
        [
            {
                c: COLUMN_PARSERS[c](v) if v and c in COLUMN_PARSERS else v
                for c, v in pairs
            }
            for pairs in (zip(columns.split(), row) for row in values)
        ],
    )


def series(spark, value, **cities):
    """Build a long-format mart time series from each city's (date, value) pairs."""
    observations = [
        (date and day(date), None if number is None else float(number), city)
        for city, pairs in cities.items()
        for date, number in pairs
    ]
    return spark.createDataFrame(
        observations, f"date date, {value} double, city string"
    ).coalesce(1)


def test_room_type_counts(spark):
    listing_rows = [
        ("b", "x", 20),
        ("b", "x", 20),
        ("b", "y", 19.99),
        ("a", None, 30),
        (None, "x", 25),
    ]
    listing_rows += [("c", "x", 50), ("a", "x", None), ("a", "x", 50, "LA")]
    listings = rows(
        spark, "listings", "neighbourhood room_type price market", *listing_rows
    )
    expected = [(1, "x", None), (0, None, "a"), (2, "x", "b")]
    assert collect_rows(exploration.room_type_counts(listings, k=3)) == expected


def test_hotel_reviews(spark):
    hotels = [
        (area, "Hotel room", n)
        for area, n in [("c", 3), ("b", 1), ("b", 2), ("d", None)]
    ]
    columns = "neighbourhood room_type number_of_reviews"
    listings = rows(spark, "listings", columns, *hotels, ("a", "hotel room", 0))
    assert collect_rows(exploration.hotel_reviews(listings, k=2)) == [
        (None, "d"),
        (3, "b"),
    ]


def test_vacant_nights_counts_all_matches_for_duplicate_join_keys(spark):
    listing_rows = [(1, "b"), (1, "b"), (2, "a"), (3, "c"), (None, "d")]
    calendar_rows = [(1, True)] * 2 + [(2, True)] * 4
    calendar_rows += [(3, False), (3, None), (None, True), (3, True, "LA")]
    result = exploration.vacant_nights(
        rows(spark, "listings", "id neighbourhood", *listing_rows),
        rows(spark, "listing_calendar", "listing_id available market", *calendar_rows),
    )
    assert collect_rows(result) == [(4, "a"), (4, "b")]


def test_medium_stay_monthly_price(spark):
    calendar_rows = [
        ("2020-02-01", 10, 14),
        ("2021-02-01", 30, 99),
        ("2020-02-01", 999, 13),
    ]
    calendar_rows += [("2020-01-01", 20, 14), ("2020-03-01", None, 14), (None, 50, 14)]
    calendar = rows(
        spark, "listing_calendar", "date price minimum_nights", *calendar_rows
    )
    expected = [(50, None), (20, 1), (20, 2), (None, 3)]
    assert collect_rows(exploration.medium_stay_monthly_price(calendar)) == expected


def test_neighbourhood_price_range(spark):
    prices = [
        ("b", 10),
        ("b", 90),
        ("b", None),
        ("a", 90),
        ("c", 9.99),
        ("c", 500),
        ("d", None),
    ]
    listings = rows(spark, "listings", "neighbourhood price", *prices)
    result = exploration.neighbourhood_price_range(listings)
    assert collect_rows(result) == [(90, 90, 90, "a"), (10, 90, 50, "b")]


def test_series_compared_by_year(spark):
    common_rows = [
        ("2020-12-31", 1),
        ("2020-01-01", 3),
        ("2019-06-01", 8),
        ("2021-01-01", 5),
        (None, 5),
    ]
    inventory = rows(
        spark, "inventory_series", "date austin", *common_rows, ("2019-07-01", 12)
    )
    values = rows(
        spark, "home_value_series", "date austin", *common_rows, ("2018-01-01", 1)
    )
    rents = rows(spark, "rent_series", "date usa", *common_rows)
    value_vs_inventory = exploration.yearly_value_vs_inventory(values, inventory)
    assert collect_rows(value_vs_inventory) == [(2, 2, 2020), (8, 10, 2019)]
    earliest_year = exploration.yearly_rent_vs_inventory(rents, inventory, k=1)
    assert collect_rows(earliest_year) == [(8, None, None, None, 10, None, None, 2019)]


def test_summer_rent_vs_nightly(spark):
    observations = [
        ("2019-06-01", 10),
        ("2020-06-01", 30),
        ("2020-08-31", 5),
        ("2020-05-31", 1),
    ]
    rents = rows(spark, "rent_series", "date austin", *observations, ("2020-07-01", 7))
    calendar = rows(spark, "listing_calendar", "date price", *observations[1:])
    assert collect_rows(exploration.summer_rent_vs_nightly(rents, calendar)) == [
        (5, 5, 8),
        (20, 30, 6),
    ]


def test_stay_limits_are_exclusive(spark):
    stays = [
        (None, "x", float(nights or 0), nights) for nights in (1, 9, 10, 90, 91, None)
    ]
    apartment = spark.createDataFrame(stays, f"{OFFER_SCHEMA}, minimum_nights long")
    assert collect_rows(short_stay_price(apartment)) == [(5, None, "x")]
    assert collect_rows(long_stay_price(apartment)) == [(91, None, "x")]


def test_months_above_average_uses_overall_mean_not_mean_of_monthly_means(spark):
    weekly_rows = [("2019-01-01", 1)] * 4 + [
        ("2019-02-01", 4),
        ("2019-03-01", 5),
        ("2019-12-31", 15),
    ]
    inventory = series(
        spark,
        "inventory",
        Boston=[*weekly_rows, ("2020-01-01", 99)],
        LA=weekly_rows[:1],
    )
    assert collect_rows(months_above_average(inventory)) == [(5, 3), (15, 12)]


def test_reports_on_home_values_and_inventory(spark):
    apartment_rows = [
        ("A", "x", 10.0, 100),
        ("A", "x", 30.0, None),
        ("A", None, 0.0, 0),
        ("B", "x", 1.0, 1),
    ]
    cleansed = spark.createDataFrame(
        apartment_rows, f"{OFFER_SCHEMA}, availability long"
    )
    yearly_rows = [
        ("2015-12-31", 100),
        ("2016-01-01", 200),
        ("2017-01-01", 100),
        ("2019-01-01", 900),
    ]
    values = series(spark, "home_value", A=yearly_rows)
    ratios = report("value_to_price", home_value=values, cleansed_apartment=cleansed)
    assert_same_rows(
        ratios, [(400.0, "A", 20.0, "x", 20.0), (400.0, "A", 0.0, None, None)]
    )
    inventory = series(spark, "inventory", A=yearly_rows, B=yearly_rows[:1])
    changes = report(
        "inventory_vs_availability", inventory=inventory, cleansed_apartment=cleansed
    )
    assert collect_rows(changes) == [(50, (100 - 50) / 2, "A")]


def test_inventory_swings_require_over_ten_percent_change_in_consecutive_months(spark):
    monthly_rows = [
        ("2019-12-01", 100),
        ("2020-01-05", 110),
        ("2020-02-01", 0),
        ("2020-03-01", 7),
    ]
    inventory = series(spark, "inventory", A=[*monthly_rows, ("2020-05-01", 1)])
    result = housing.compute_monthly_inventory_changes(inventory)
    expected = [(10.0, False), (-100.0, True), (None, False)]
    assert_same_rows(result.select("percent_change", "is_swing"), expected)


def test_drawdown_breaks_ties_by_earliest_date(spark):
    values = [
        (f"2020-0{month}-01", v)
        for month, v in enumerate([100, 100, 80, 0, 200, 160], 1)
    ]
    result = housing.compute_home_value_drawdown(series(spark, "home_value", A=values))
    assert collect_rows(result) == [("A", 20, day("2020-01-01"), day("2020-03-01"))]


def test_moving_average_covers_sixty_calendar_months(spark):
    values = [("2015-01-31", 100), ("2019-12-31", 300), ("2020-01-31", 900)]
    result = housing.compute_home_value_moving_average(
        series(spark, "home_value", A=values)
    )
    expected = [(1, 100.0, 1.0), (2, 200.0, 1.5), (2, 600.0, 1.5)]
    assert_same_rows(
        result.select("months_covered", "trailing_value", "value_ratio"), expected
    )


def test_rent_growth_ties_share_a_rank(spark):
    rents = series(
        spark,
        "rental",
        A=[("2018-01-01", 100), ("2020-12-31", 121), ("2021-01-01", 999)],
        B=[("2019-01-01", 10), ("2020-01-01", 11)],
        C=[("2018-01-01", 0), ("2019-01-01", 10), ("2020-01-01", 5)],
        D=[("2020-01-01", 1)],
    )
    ranking = housing.rank_cities_by_rent_growth(rents).select(
        "city", "growth_percent", "growth_rank"
    )
    assert_same_rows(ranking, [("A", 10.0, 1), ("B", 10.0, 1), ("C", -50.0, 3)])
    ratio = housing.compute_price_to_rent_ratio(
        series(spark, "home_value", D=[("2020-06-30", 240)]), rents
    )
    assert collect_rows(ratio.select("city", "year", "years_of_rent")) == [
        ("D", 2020, 20)
    ]


def test_occupancy_blocked_periods_revenue_and_lead_times(spark):
    early_scrape = "2020-01-01"
    late_scrape = "2020-01-31T23:00"
    calendar = rows(
        spark,
        "listing_calendar",
        "listing_id date available price scraped_at",
        (1, "2020-01-31", True, 1, early_scrape),
        (1, "2020-01-31", False, 40, late_scrape),
        (1, "2020-01-31", False, 50, late_scrape),
        (1, "2020-02-01", False, None, early_scrape),
        (1, "2020-02-01", None, 7, late_scrape),
        (1, "2020-02-02", False, 9, late_scrape),
        (1, "2020-02-02", True, 9, late_scrape),
        (1, "2020-02-03", False, 5, early_scrape),
        (1, None, False, 5, early_scrape),
    )
    listings = rows(spark, "listings", "id host_id", (1, 7), (1, 7))
    january = day("2020-01-01")
    february = day("2020-02-01")
    assert_same_rows(
        occupancy.calendar_occupancy(listings, calendar),
        [("Austin", january, 1, 1, 1, 100.0), ("Austin", february, 1, 3, 2, 200 / 3)],
    )
    blocked_periods = occupancy.find_blocked_periods(calendar).select(
        "last_night", "nights"
    )
    assert_same_rows(blocked_periods, [(february, 2), (day("2020-02-03"), 1)])
    revenue = occupancy.get_top_hosts_by_revenue(listings, calendar)
    assert collect_rows(revenue) == [("Austin", 1, 7, 1, 3, 55)]
    booking = (
        1,
        day("2020-01-31"),
        parse_utc_timestamp(early_scrape),
        parse_utc_timestamp(late_scrape),
        0,
        30,
    )
    assert collect_rows(occupancy.compute_booking_lead_times(calendar)) == [booking]


def test_panel_correlation_and_breakeven(spark):
    monthly_rows = [(f"2020-0{month}-01", 100 * month) for month in (1, 2, 3)]
    calendar_rows = [
        (1, date, 400 - rent, 8 + rent // 100) for date, rent in monthly_rows
    ]
    calendar = rows(
        spark,
        "listing_calendar",
        "listing_id date price minimum_nights",
        *calendar_rows,
    )
    listing_rows = [
        (1, 50, "2020-02-01"),
        (2, 0, "2020-01-31T23:59"),
        (3, 50, "2019-12-31"),
    ]
    listings = rows(spark, "listings", "id price scraped_at", *listing_rows)
    rents = series(spark, "rental", Austin=monthly_rows)
    values = series(spark, "home_value", Elm=monthly_rows)

    panel = comparisons.build_market_month_panel(
        calendar, rents, values, series(spark, "inventory")
    )
    expected = [(300.0, 100.0, None), (200.0, 200.0, None)]
    assert_same_rows(panel.select("nightly_price", "rent", "home_value"), expected)
    correlation = comparisons.compute_short_long_term_correlation(
        listings, calendar, rents
    )
    assert_same_rows(correlation, [("Austin", 3, -1.0)])
    breakeven = comparisons.compute_breakeven_nights(listings, rents).select(
        "listing_id", "rent", "nights"
    )
    assert_same_rows(breakeven, [(1, 200.0, 4.0), (2, 100.0, None), (3, None, None)])


def test_demand_and_rent_growth_correlation(spark):
    listings = rows(spark, "listings", "id city", (0, "A"), (1, "B"), (2, None))
    review_rows = [(n, "2019-05-01") for n in range(3)] * 2
    review_rows += [(n, f"2020-05-0{d + 1}") for n in range(3) for d in range(2**n)]
    rents_2020 = {"A": 100, "B": 105, "Austin": 110}
    rents_by_city = {
        city: [("2019-01-01", 100), ("2020-01-01", rent)]
        for city, rent in rents_2020.items()
    }
    reviews = rows(spark, "listing_reviews", "listing_id date", *review_rows)
    result = comparisons.correlate_demand_with_rent_growth(
        listings, reviews, series(spark, "rental", **rents_by_city)
    )
    assert_same_rows(result, [(2020, 3, math.log(2), 5.0, 1.0, 5 / math.log(2))])


def test_supply_bands_and_shares(spark):
    listing_rows = [
        (1, 29, " entire HOME", 9, 5),
        (2, 30, None, 10, 0),
        (3, 59, "Yurt", 90, None),
    ]
    columns = "id availability_365 room_type minimum_nights number_of_reviews"
    listings = rows(
        spark, "listings", columns, *listing_rows, (4, None, "Hotel room", 91, 0)
    )
    review_rows = [(1, f"2020-01-{d:02}") for d in range(1, 11)] + [
        (2, "2020-01-01")
    ] * 10
    reviews = rows(spark, "listing_reviews", "listing_id date", *review_rows)
    calendar_rows = [
        (1, 1095, "2020-01-01"),
        (1, 1096, "2020-01-01"),
        (2, 2000, None),
        (2, None, None),
    ]
    calendar = rows(
        spark,
        "listing_calendar",
        "listing_id maximum_nights date",
        *calendar_rows,
        (3, 1095),
    )

    bands = supply.compute_availability_histogram(listings).select(
        "band_start", "share"
    )
    assert_same_rows(bands, [(0, 0.25), (30, 0.5), (None, 0.25)])
    assert collect_rows(supply.compute_room_type_mix(listings)) == [
        ("Austin", 4, 0.25, 0, 0, 0.25, 0.5)
    ]
    assert collect_rows(supply.multi_year_stay_offers(calendar)) == [
        ("Austin", 3, 2, 1, 2000)
    ]
    effect = supply.compute_review_effect(listings, reviews).select(
        "stay", "review_band"
    )
    assert_same_rows(effect, [("short", 10), ("medium", 1), ("medium", 0), ("long", 0)])
    activity = supply.summarise_listing_activity(listings, calendar, reviews)
    expected = [(1, 1, -5), (2, 0, -10), (3, 0, None), (4, 0, 0)]
    assert_same_rows(
        activity.select("listing_id", "calendar_days", "review_gap"), expected
    )


def test_column_profiles_and_duplicate_conflicts(spark):
    values = [
        ("m", 1, "a"),
        ("m", 1, "b"),
        ("m", 2, "a"),
        ("m", 2, None),
        ("m", None, None),
    ]
    df = spark.createDataFrame(values, "market string, key long, name string")
    expected = [("m", "key", 5, 1, 2), ("m", "name", 5, 2, 2)]
    assert_same_rows(profiling.profile_columns(df), expected)
    conflicts = profiling.count_duplicate_conflicts(df, ["key"])
    assert_same_rows(conflicts, [("market", 2, 0, 0), ("name", 2, 1, 1)])


def test_unknown_neighbourhoods_missing_calendars_and_skewed_keys(spark):
    listing_rows = [(1, " Elm"), (1, "ELM"), (2, "Oak"), (3, " "), (None, "Oak")]
    listings = rows(spark, "listings", "id neighbourhood", *listing_rows)
    neighbourhoods = rows(
        spark, "neighbourhoods", "neighbourhood", ["elm"], ["Ash"], ["Ash"]
    )
    calendar = rows(
        spark, "listing_calendar", "listing_id market", *[[1]] * 9, (2, "LA"), [None]
    )
    assert_same_rows(
        profiling.check_neighbourhood_coverage(listings, neighbourhoods).drop("market"),
        [("elm", 2, 1, "matched"), ("oak", 2, 1, "unknown"), ("ash", 0, 0, "unused")],
    )
    unmatched_listings = profiling.find_listings_without_calendar(listings, calendar)
    assert_same_rows(
        unmatched_listings, [("Austin", 2, 1, True), ("Austin", 3, 1, False)]
    )
    assert collect_rows(profiling.find_skewed_listing_keys(calendar, 0.9, 0.11)) == [
        (1, 9, 10)
    ]


def test_detects_and_interpolates_series_gaps(spark):
    observations = [
        ("2019-11-05", 5),
        ("2019-11-20", 15),
        ("2019-12-01", 0),
        ("2020-02-01", 40),
    ]
    observations.append((None, 1))
    rents = series(spark, "rental", A=observations)
    inventory = series(spark, "inventory", A=observations)
    # A rent of 0 is non-null, so December is not a gap, but it is excluded as an interpolation input.
    gap = ("rental", "A", day("2020-01-01"), day("2020-01-01"), 1)
    assert collect_rows(profiling.find_series_gaps({"rental": rents})) == [gap]
    resampled = repairs.resample_market_series(
        rents, series(spark, "home_value"), inventory
    )
    assert collect_rows(
        resampled.orderBy("series", "month_start").select("readings", "value")
    ) == [
        *[(2, 10), (1, 0), (0, 20), (1, 40)],
        *[(2, 10), (0, 20), (0, 30), (1, 40)],
    ]


def test_locations_are_repaired(spark):
    cases = [
        ((1, 30, -97, " elm "), (30.0, -97.0, False, "ELM", "listed")),
        ((2, 30, -97, "Oak"), (30.0, -97.0, False, "Oak", "listed")),
        ((3, -98, 31, "Oak"), (31.0, -98.0, True, "Oak", "listed")),
        ((4, 30.1, -97, " Ash"), (30.1, -97.0, False, " Ash", "unlisted")),
        ((5, 30.1, -97, " "), (30.1, -97.0, False, "ELM", "nearest")),
        ((6, 60, 140, None), (60.0, 140.0, False, "Oak", "nearest")),
        ((7, 0, 0, None), (None, None, False, None, "unknown")),
        ((8, 95, -97, ""), (None, None, False, None, "unknown")),
        ((9, 30, -97, None, "LA"), (30.0, -97.0, False, None, "unknown")),
    ]
    columns = "id latitude longitude neighbourhood market"
    listings = rows(spark, "listings", columns, *[input_row for input_row, _ in cases])
    neighbourhoods = rows(
        spark, "neighbourhoods", "neighbourhood", ["Elm"], ["ELM"], ["Oak"], [" "]
    )
    repaired = repairs.repair_locations(listings, neighbourhoods).drop("market")
    assert_same_rows(
        repaired, [(input_row[0], *expected) for input_row, expected in cases]
    )
