"""Host analyses: ownership concentration and networks of linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, try_divide, when

from rentmart.functions.arithmetic import sum_or_zero
from rentmart.operators.components import build_star_edges, with_component
from rentmart.operators.joins import join_aggregate, join_null_safe
from rentmart.operators.ranking import cumulative_histogram, quantile
from rentmart.plans.current import current_listings
from rentmart.sources.tables import read_table


def summarise_host_behaviour_by_area(listings: DataFrame) -> DataFrame:
    """Compute host concentration, mean price and median minimum stay per neighbourhood.

    ``multi_host_share`` is the share of listings whose host has multiple listings across all
    areas. ``top_host_share`` is the share held by the host with the most listings in the area.
    """
    area_keys = ["market", "neighbourhood"]
    listings_with_host = current_listings(listings).filter(isnotnull("host_id"))
    host_totals = listings_with_host.groupBy("host_id").agg(
        count("*").alias("anywhere")
    )
    host_area_count = col("here")
    multi_host_listing_count = sum_or_zero(when(col("anywhere") > 1, host_area_count))
    area_stats = (
        listings_with_host.groupBy(*area_keys, "host_id")
        .agg(
            count("*").alias("here"),
            F.sum("price").alias("price_sum"),
            count("price").alias("prices"),
        )
        .join(host_totals, "host_id")
        .groupBy(*area_keys)
        .agg(
            F.sum(host_area_count).alias("listings"),
            count("*").alias("hosts"),
            (multi_host_listing_count / F.sum(host_area_count)).alias(
                "multi_host_share"
            ),
            (F.max(host_area_count) / F.sum(host_area_count)).alias("top_host_share"),
            try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
        )
    )
    min_stay_counts = (
        listings_with_host.filter(isnotnull("minimum_nights"))
        .groupBy(*area_keys, "minimum_nights")
        .count()
    )
    medians = (
        cumulative_histogram(min_stay_counts, area_keys, "minimum_nights")
        .groupBy(*area_keys)
        .agg(quantile("minimum_nights", 0.5).alias("median_minimum_nights"))
    )
    return join_null_safe(area_stats, medians, area_keys, "left")


def find_host_networks(listings: DataFrame) -> DataFrame:
    """Find connected components of hosts, linking hosts that have held the same listing."""
    listing_hosts = (
        listings.filter(isnotnull("host_id")).select("id", "host_id").distinct()
    )
    # All hosts of a listing are in the same network, so count it once, under the lowest host ID.
    attributed_listings = (
        listing_hosts.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("host_id").alias("host_id"))
        .select("host_id", lit(1).alias("listings"))
    )
    hosts = (
        attributed_listings.unionByName(
            listing_hosts.select("host_id", lit(0).alias("listings"))
        )
        .groupBy("host_id")
        .agg(F.sum("listings").alias("listings"))
    )
    host_components = with_component(
        hosts, "host_id", build_star_edges(listing_hosts, ["id"], "host_id")
    )
    networks = host_components.groupBy("component").agg(
        F.min("host_id").alias("network_id"),
        count("*").alias("network_hosts"),
        F.sum("listings").alias("network_listings"),
    )
    return join_aggregate(host_components, networks, ["component"]).drop(
        "component", "listings"
    )


def run_host_behaviour_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ownership, prices and stay policies in each neighbourhood."""
    return summarise_host_behaviour_by_area(read_table(spark, data_dir, "listings"))


def run_host_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts that have held the same listings."""
    return find_host_networks(read_table(spark, data_dir, "listings"))
