from functools import partial

import pytest
from pyspark.sql.functions import lit

from rentmart.plans import exploration, mart
from rentmart.plans.reports import publish_report, report
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import MART, REPORT
from tests.support import assert_same_rows, day, get_physical_plan, collect_rows, table


def test_hosts_are_deduplicated_only_within_a_market(spark):
    host = dict(host_id=1, host_name="a", calculated_host_listings_count=2)
    listings = table(spark, "listings", [host, host, {**host, "market": "LA"}])
    assert collect_rows(mart.build_mart_host(listings)) == [(1, "a", 2)] * 2


def test_city_label_applies_to_all_unpivoted_markets(spark):
    rent_date = day("2020-01-01")
    wide_df = table(
        spark,
        "rent_series",
        [dict(date=rent_date, usa=9.0, austin=1.0, boston=1.0, city="X")],
    )
    assert_same_rows(
        mart.build_mart_series(wide_df, "rental"),
        [(rent_date, v, "X") for v in (1.0, 1.0, None)],
    )


def test_numeric_neighbourhoods_are_cast_to_string(spark, tmp_path):
    listings = table(spark, "listings", [dict(id=1)]).withColumn(
        "neighbourhood", lit(78701)
    )
    listings.write.parquet(f"{tmp_path}/listings.parquet")
    assert collect_rows(mart.run_mart_location(spark, str(tmp_path))) == [
        (1, None, "78701", None, None)
    ]


def test_rebuilding_mart_overwrites_tables(spark, warehouse, odd_dir):
    read_staged = partial(read_table, spark, odd_dir)
    first_result = collect_rows(mart.build_mart(warehouse, read_staged))
    assert_same_rows(mart.build_mart(warehouse, read_staged), first_result)
    assert_same_rows(
        warehouse.read(MART, "cities"), [("Austin",), ("Boston",), ("LA",)]
    )


def test_report_view_reflects_source_table_updates(spark, warehouse):
    def save_rents(rent_2018):
        rows = [
            (day("2017-01-01"), 100.0),
            (day("2018-01-01"), rent_2018),
            (day("2020-01-01"), 121.0),
        ]
        rents = spark.createDataFrame(rows, "date date, rental double")
        warehouse.save(MART, "longrent", rents.withColumn("city", lit("X")))

    save_rents(110.0)
    assert collect_rows(publish_report(warehouse, "rent_increase")) == [
        (10, 100, 110, 2017, 2018, "X")
    ]
    save_rents(150.0)
    assert warehouse.read(REPORT, "rent_increase").first().percent_rent_increase == 50
    assert (
        spark.catalog.getTable(warehouse.table(REPORT, "rent_increase")).tableType
        == "VIEW"
    )


def test_occupancy_report_excludes_cities_without_availability(spark):
    availability_rows = [("A", 0), ("A", 0), ("A", 0), ("A", 5), ("B", 0), ("B", 0)]
    rents = [
        (day(f"{year}-01-01"), year - 2017.0, city)
        for year in (2018, 2019)
        for city in "AB"
    ]
    result = report(
        "rent_vs_occupancy",
        longrent=spark.createDataFrame(rents, "date date, rental double, city string"),
        cleansed_apartment=spark.createDataFrame(
            availability_rows, "city string, availability bigint"
        ),
    )
    assert collect_rows(result) == [(100.0, "A", 75.0)]


@pytest.mark.parametrize(("align_years", "home_value"), [(False, 200.0), (True, 300.0)])
def test_home_values_are_averaged_over_all_years_unless_aligned(
    spark, align_years, home_value
):
    june = day("2020-06-01")
    rows = [dict(date=day("2019-06-30"), austin=100.0), dict(date=june, austin=300.0)]
    home_values = table(spark, "home_value_series", rows)
    calendar = table(
        spark, "listing_calendar", [dict(date=june, price=50.0, minimum_nights=10)]
    )
    rents = table(spark, "rent_series", [dict(date=june, austin=7.0)])

    by_year = exploration.yearly_value_vs_short_stay(
        home_values, calendar, align_years=align_years
    )
    by_month = exploration.monthly_value_vs_rent(
        rents, home_values, align_years=align_years
    )
    assert collect_rows(by_year) == [(home_value, 50.0, 2020)]
    assert collect_rows(by_month) == [(home_value, 7.0, 6)]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        exploration.run_yearly_value_vs_inventory(spark, sample_dir)
    )
    assert plan.count("LessThan(date,2021-01-01)") == 2
    assert "boston" not in plan
    calendar_read_schema = (
        "struct<listing_id:bigint,maximum_nights:bigint,market:string>"
    )
    assert calendar_read_schema in get_physical_plan(
        mart.compute_mart_table(spark, sample_dir, "apartment")
    )
