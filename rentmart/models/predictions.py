"""Price and sold-out probability models for listings."""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    when,
)

from rentmart.functions.arithmetic import sum_or_zero
from rentmart.functions.dates import utc_date
from rentmart.models.features import (
    build_category,
    is_held_out,
    log1p_amount,
    with_features,
)
from rentmart.operators.joins import broadcast_if_small
from rentmart.plans.current import current_listings
from rentmart.sources.tables import read_table
from rentmart.sources.workspace import checkpoint

PRICE_GROUPS = (
    ["room_type"],
    ["market"],
    ["market", "neighbourhood"],
    ["market", "city"],
)
# Pseudo-count of zero-residual listings used to shrink each group's mean towards zero.
PRIOR_LISTINGS = 3


def predict_prices(listings: DataFrame) -> DataFrame:
    """Predict each listing's nightly price from room type, location and three numeric features.

    Log price is fitted in stages, from coarse groups to fine ones. Each stage adds the group's
    smoothed mean training residual. These means are joined as lookup tables, so high-cardinality
    columns such as city are supported. The last stage is a ridge regression on the numeric
    features, solved with the normal equations. Predictions are clipped to the training price range.
    """
    numeric_cols = ["minimum_nights", "number_of_reviews", "availability_365"]
    groups = {f"by_{columns[-1]}": build_category(*columns) for columns in PRICE_GROUPS}
    df = checkpoint(
        current_listings(listings).select(
            "listing_id",
            is_held_out(),
            "price",
            array(*map(log1p_amount, numeric_cols)).alias("numbers"),
            *[group.alias(name) for name, group in groups.items()],
        )
    )
    target = when(~col("held_out") & (col("price") > 0), col("price"))
    min_price, max_price, mean = df.agg(
        F.min(target), F.max(target), avg(log(target))
    ).first()
    if min_price == max_price:
        predicted = lit(min_price).cast("double")
    else:
        df = df.withColumn("fit", lit(mean))
        residual = log(target) - col("fit")
        effect = sum_or_zero(residual) / (count(residual) + PRIOR_LISTINGS)
        for name in groups:
            effects = checkpoint(df.groupBy(name).agg(effect.alias("effect")))
            df = df.join(broadcast_if_small(effects), name)
            df = df.withColumn("fit", col("fit") + col("effect")).drop("effect")
        df = df.withColumns(
            {"features": array_to_vector(col("numbers")), "label": residual}
        )
        regression = LinearRegression(regParam=0.05, solver="normal")
        df = regression.fit(df.filter(isnotnull("label"))).transform(df)
        unclipped = exp(col("fit") + col("prediction"))
        predicted = greatest(least(unclipped, lit(max_price)), lit(min_price))
    return df.select(
        "listing_id", "held_out", "price", predicted.alias("predicted_price")
    )


def predict_sold_out(listings: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Estimate each listing's probability of having no availability using logistic regression."""
    review_age = datediff(utc_date("scraped_at"), "last_review")
    features = {
        "room_type": build_category("room_type"),
        "price": log1p_amount("price"),
        "unpriced": log1p_amount("price") == 0,
        "reviews": log1p_amount("number_of_reviews"),
        "host_size": log1p_amount("calculated_host_listings_count"),
        "never_reviewed": isnull("last_review"),
        **{
            f"quiet_{days}_days": (review_age > days).cast("double")
            for days in (90, 180, 365)
        },
    }
    sold_out = (col("availability_365") <= 0).alias("sold_out")
    df = with_features(current_listings(listings), features, slots=2**10)
    df = checkpoint(df.select("listing_id", is_held_out(), sold_out, "features"))
    training = df.filter(~col("held_out") & isnotnull("sold_out")).withColumn(
        "label", col("sold_out").cast("double")
    )

    (base_rate,) = training.agg(avg("label")).first()
    if base_rate in (None, 0, 1):
        probability = lit(base_rate).cast("double")
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=max_iterations).fit(
            training
        )
        if model.summary.totalIterations >= max_iterations:
            warnings.warn(
                f"The fit didn't converge in {max_iterations} iterations", stacklevel=2
            )
        df = model.transform(df)
        probability = vector_to_array(col("probability"))[1]
    return df.select(
        "listing_id", "held_out", "sold_out", probability.alias("probability")
    )


def run_price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a nightly price model on listing attributes and score every listing."""
    return predict_prices(read_table(spark, data_dir, "listings"))


def run_sold_out_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sold-out classifier on price, reviews and host size and score every listing."""
    return predict_sold_out(read_table(spark, data_dir, "listings"))
