"""Host segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from rentmart.plans.current import current_listings
from rentmart.sources.tables import read_table
from rentmart.sources.workspace import checkpoint

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
VARIANCE_TOLERANCE = 1e-12


def build_host_profiles(listings: DataFrame) -> DataFrame:
    """Aggregate valid listings per host: count and mean price, minimum stay and availability."""
    is_valid = (
        isnotnull("host_id")
        & isnotnull("availability_365")
        & (F.col("price") > 0)
        & (F.col("minimum_nights") >= 1)
    )
    return (
        current_listings(listings)
        .filter(is_valid)
        .groupBy("host_id")
        .agg(
            count("*").alias("listings"),
            avg("price").alias("avg_price"),
            avg("minimum_nights").alias("avg_minimum_nights"),
            avg("availability_365").alias("avg_availability"),
        )
    )


def cluster_hosts(listings: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Cluster host profiles with k-means, log-scaling listing count, price and minimum stay."""
    hosts = checkpoint(build_host_profiles(listings))
    features = [
        *map(log, ("listings", "avg_price", "avg_minimum_nights")),
        F.col("avg_availability"),
    ]
    scaled_features = _standardise_features(hosts, features)
    if not scaled_features:
        return hosts.withColumn("segment", lit(0).cast("long"))
    points = hosts.withColumn("features", array_to_vector(array(*scaled_features)))
    # The block solver fails if there are fewer than k distinct points.
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=0.01, solver="row")
    segmented = kmeans.fit(points).transform(points)
    return segmented.select(
        *hosts.columns, F.col("prediction").cast("long").alias("segment")
    )


def run_host_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five segments by listing count, price, minimum stay and availability."""
    return cluster_hosts(read_table(spark, data_dir, "listings"))


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    moments = df.agg(*[struct(avg(col), stddev_pop(col)) for col in features]).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, moments, strict=True)
        if stddev is not None and stddev > VARIANCE_TOLERANCE
    ]
