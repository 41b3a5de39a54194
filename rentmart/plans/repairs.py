"""Repair jobs that correct listing locations and interpolate gaps in the market series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    nullif,
    sequence,
    trim,
    when,
)

from rentmart.functions.dates import month_index, month_start
from rentmart.functions.geo import has_valid_coordinates
from rentmart.operators.closest import find_closest_candidates
from rentmart.operators.ranking import cumulative_histogram, quantile
from rentmart.operators.reshape import union_labelled
from rentmart.plans.current import get_latest_listings
from rentmart.plans.mart import compute_mart_table
from rentmart.sources.tables import read_tables
from rentmart.sources.warehouse import CLEANSED, Warehouse
from rentmart.sources.workspace import checkpoint

COORDINATE_COLUMNS = ("latitude", "longitude")
# A point is in its market if both coordinates are within this many degrees of the market's medians.
MAX_MARKET_OFFSET_DEGREES = 10


def repair_locations(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return one row per listing with repaired coordinates and a standardised neighbourhood.

    ``source`` records the neighbourhood's origin: 'listed' (in the market's reference list after
    trimming and lowercasing), 'unlisted' (not in the list, kept as is), 'nearest' (imputed from
    the nearest listing with a listed neighbourhood) or 'unknown'.
    """
    normalised_name = nullif(lower(trim("neighbourhood")), lit("")).alias("name")
    canonical_names = neighbourhoods.groupBy("market", normalised_name).agg(
        F.min("neighbourhood").alias("listed")
    )
    columns = ["id", "market", *COORDINATE_COLUMNS, "neighbourhood"]
    latest = checkpoint(get_latest_listings(listings).select(*columns))
    locations = checkpoint(
        _repair_coordinates(latest)
        .select("*", normalised_name)
        .join(canonical_names, ["market", "name"], "left")
    )
    geolocated = locations.filter(isnotnull("latitude")).withColumnRenamed(
        "market", "group"
    )
    candidates = geolocated.filter(isnotnull("listed"))
    imputed = find_closest_candidates(
        geolocated.filter(isnull("name")), candidates
    ).join(
        candidates.selectExpr("id AS candidate_id", "listed AS nearest"), "candidate_id"
    )
    names_by_source = {
        "listed": col("listed"),
        "unlisted": when(isnotnull("name"), col("neighbourhood")),
        "nearest": col("nearest"),
    }
    source_labels = [
        when(value.isNotNull(), source) for source, value in names_by_source.items()
    ]
    return locations.join(imputed, "id", "left").select(
        col("id").alias("listing_id"),
        "market",
        *COORDINATE_COLUMNS,
        "swapped",
        coalesce(*names_by_source.values()).alias("neighbourhood"),
        coalesce(*source_labels, lit("unknown")).alias("source"),
    )


def resample_market_series(
    longrent: DataFrame, home_value: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Resample each series to monthly means per city, from its first to its last observed month.

    Missing months are linearly interpolated. Only positive values count as observations, except
    that inventory may be 0. Window functions run after aggregation, over one row per month.
    """
    observations = {
        "rent": longrent.withColumnRenamed("rental", "value").filter("value > 0"),
        "home_value": home_value.withColumnRenamed("home_value", "value").filter(
            "value > 0"
        ),
        "inventory": inventory.withColumnRenamed("inventory", "value").filter(
            "value >= 0"
        ),
    }
    window = Window.partitionBy("series", "city").orderBy("month_start")
    month = month_index("month_start")
    month_offset = col("step")
    return (
        union_labelled(observations, "series")
        .filter(isnotnull("date"))
        .groupBy("series", "city", month_start("date"))
        .agg(count("*").alias("readings"), avg("value").alias("value"))
        .withColumn("gap", coalesce(lead(month).over(window) - month, lit(1)))
        .withColumn("rise", coalesce(lead("value").over(window) - col("value"), lit(0)))
        .withColumn("step", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            "series",
            "city",
            add_months("month_start", month_offset).alias("month_start"),
            when(month_offset == 0, col("readings")).otherwise(0).alias("readings"),
            (col("value") + col("rise") * month_offset / col("gap")).alias("value"),
        )
    )


def run_repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save listing locations with swapped coordinates fixed and missing neighbourhoods imputed."""
    repaired = repair_locations(
        *read_tables(spark, data_dir, "listings", "neighbourhoods")
    )
    return Warehouse.scratch(spark).save(CLEANSED, "location", repaired)


def run_resample_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three market series resampled to a monthly frequency with gaps interpolated."""
    series = [
        compute_mart_table(spark, data_dir, name)
        for name in ("longrent", "home_value", "inventory")
    ]
    monthly_series = resample_market_series(*series)
    return Warehouse.scratch(spark).save(CLEANSED, "monthly_series", monthly_series)


def _repair_coordinates(listings: DataFrame) -> DataFrame:
    """Swap coordinates that fall in their market only when reversed; set invalid ones to null."""
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    has_coordinates = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    unpivoted = listings.filter(has_coordinates).unpivot(
        "market", list(COORDINATE_COLUMNS), "axis", "degrees"
    )
    histogram = unpivoted.groupBy("market", "axis", "degrees").count()
    market_centres = (
        cumulative_histogram(histogram, ["market", "axis"], "degrees")
        .groupBy("market", "axis")
        .agg(quantile("degrees", 0.5).alias("median"))
        .groupBy("market")
        .pivot("axis", list(COORDINATE_COLUMNS))
        .max("median")
        .toDF("market", "north", "east")
    )

    def is_in_market(lat: Column, lon: Column) -> Column:
        offsets = F.abs(lat - col("north")), F.abs(lon - col("east"))
        return greatest(*offsets) <= MAX_MARKET_OFFSET_DEGREES

    is_swapped = (
        has_coordinates
        & is_in_market(longitude, latitude)
        & ~is_in_market(latitude, longitude)
    )
    corrected_lat = when(is_swapped, longitude).otherwise(latitude)
    corrected_lon = when(is_swapped, latitude).otherwise(longitude)
    is_valid = has_coordinates & has_valid_coordinates(corrected_lat, corrected_lon)
    repaired_columns = {
        "latitude": when(is_valid, corrected_lat),
        "longitude": when(is_valid, corrected_lon),
    }
    with_centres = listings.join(market_centres, "market", "left")
    return with_centres.withColumns({**repaired_columns, "swapped": is_swapped}).drop(
        "north", "east"
    )
