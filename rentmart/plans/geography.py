"""Geospatial analyses based on coordinates, ignoring neighbourhood and market boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, isnotnull

from rentmart.functions.geo import has_valid_coordinates
from rentmart.operators.components import build_adjacent_cell_edges, with_component
from rentmart.operators.joins import join_aggregate
from rentmart.operators.nearest import find_nearest_neighbours
from rentmart.plans.current import current_listings
from rentmart.sources.tables import read_table
from rentmart.sources.workspace import checkpoint


def compare_nearby_prices(
    listings: DataFrame, k: int = 5, max_metres: int = 1000
) -> DataFrame:
    """Compare each listing's price with the mean of its ``k`` nearest same-room-type neighbours."""
    points = checkpoint(
        _get_geolocated_listings(listings)
        .filter((col("price") > 0) & isnotnull("room_type"))
        .selectExpr(
            "listing_id AS id", "room_type AS group", "latitude", "longitude", "price"
        )
    )
    prices = points.select("id", "price")
    neighbour_stats = (
        find_nearest_neighbours(points, k, max_metres)
        .join(prices.withColumnRenamed("id", "neighbour_id"), "neighbour_id")
        .groupBy("id")
        .agg(count("*").alias("neighbours"), avg("price").alias("neighbour_price"))
    )
    return (
        prices.join(neighbour_stats, "id", "left")
        .fillna(0, ["neighbours"])
        .withColumn("price_ratio", col("price") / col("neighbour_price"))
        .withColumnRenamed("id", "listing_id")
    )


def find_listing_hotspots(
    listings: DataFrame, cells_per_degree: int = 128, min_listings: int = 3
) -> DataFrame:
    """Count listings per grid cell and cluster adjacent cells with at least ``min_listings`` each.

    A hotspot's ID is its smallest listing ID. Cells below the threshold have no hotspot.
    """
    cells = checkpoint(
        _get_geolocated_listings(listings)
        .groupBy(
            floor(cells_per_degree * col("latitude")).alias("cell_y"),
            floor(cells_per_degree * col("longitude")).alias("cell_x"),
        )
        .agg(count("*").alias("listings"), F.min("listing_id").alias("first_id"))
    )
    is_dense = col("listings") >= min_listings
    edges = build_adjacent_cell_edges(cells.filter(is_dense), "first_id")
    cell_components = with_component(cells, "first_id", edges)
    hotspots = (
        cell_components.filter(is_dense)
        .groupBy("component")
        .agg(
            F.min("first_id").alias("hotspot_id"),
            F.sum("listings").alias("hotspot_listings"),
        )
    )
    return join_aggregate(cell_components, hotspots, ["component"], "left").drop(
        "component", "first_id"
    )


def run_nearby_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with its five nearest same-room-type neighbours within 1 km."""
    return compare_nearby_prices(read_table(spark, data_dir, "listings"))


def run_listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with high listing density."""
    return find_listing_hotspots(read_table(spark, data_dir, "listings"))


def _get_geolocated_listings(listings: DataFrame) -> DataFrame:
    return current_listings(listings).filter(
        has_valid_coordinates(col("latitude"), col("longitude"))
    )
