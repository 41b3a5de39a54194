"""Feature engineering and the holdout split shared by the listing-level models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    log1p,
    lower,
    trim,
)

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag listings in the holdout test set, which are excluded from training but still scored."""
    return (col("listing_id") % HOLDOUT_MODULUS == 0).alias("held_out")


def build_category(*columns: str) -> Column:
    """Concatenate trimmed, lowercased string columns into one category, treating null as empty."""
    return concat_ws("/", *[coalesce(lower(trim(c)), lit("")) for c in columns])


def log1p_amount(amount: Column | str) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as 0."""
    return log1p(greatest(amount, lit(0)))


def with_features(
    df: DataFrame, features: Mapping[str, Column], slots: int
) -> DataFrame:
    """Add the ``features`` vector column. Strings and booleans are one-hot encoded; numbers are kept.

    Feature hashing into ``slots`` dimensions needs no category vocabulary, so it avoids a pass over
    the data and handles values not seen in training.
    """
    feature_cols = {f"feature_{name}": column for name, column in features.items()}
    hasher = FeatureHasher(
        numFeatures=slots, inputCols=list(feature_cols), outputCol="features"
    )
    return hasher.transform(df.withColumns(feature_cols)).drop(*feature_cols)
