"""Per-market regression of nightly price on listing attributes."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline_outer,
    isnotnull,
    lit,
    log,
    log1p,
    pandas_udf,
)

from rentmart.plans.current import current_listings
from rentmart.plans.supply import ROOM_TYPES
from rentmart.sources.tables import read_table


def price_terms() -> dict[str, Column]:
    """Return the regression terms, intercept first. Entire home is the baseline room type."""
    room_indicators = {
        term: col("room_type").eqNullSafe(ROOM_TYPES[term]).cast("double")
        for term in ("private_room", "shared_room", "hotel_room")
    }
    return {
        "intercept": lit(1.0),
        **room_indicators,
        "log_minimum_nights": log("minimum_nights"),
        "log_reviews": log1p("number_of_reviews"),
        "availability": col("availability_365") / 365,
    }


def fit_price_drivers(listings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of ln(price) per market; the intercept is not penalised.

    A single aggregation computes each market's Gram matrix, which is sufficient for least squares.
    """
    terms = price_terms()
    n_terms = len(terms)

    @pandas_udf("array<double>")
    def ridge_udf(sums: pd.Series) -> pd.Series:
        def solve_normal_equations(upper_triangle: np.ndarray) -> np.ndarray:
            gram = np.zeros((n_terms + 1, n_terms + 1))
            gram[np.triu_indices(n_terms + 1)] = upper_triangle
            gram += np.triu(gram, 1).T
            ridge = np.diag([0] + [penalty] * (n_terms - 1))
            return np.linalg.solve(
                gram[:n_terms, :n_terms] + ridge, gram[:n_terms, n_terms]
            )

        return sums.map(solve_normal_equations)

    is_valid = (
        (col("price") > 0)
        & (col("minimum_nights") >= 1)
        & (col("number_of_reviews") >= 0)
        & isnotnull("availability_365")
    )
    pairs = combinations_with_replacement(map(col, [*terms, "log_price"]), 2)
    sums_of_products = array(*[F.sum(a * b) for a, b in pairs])
    fitted = (
        current_listings(listings)
        .where(is_valid)
        .withColumns({**terms, "log_price": log("price")})
        .groupBy("market")
        .agg(sums_of_products.alias("sums"), count("*").alias("listings"))
        .withColumns({"term": lit(list(terms)), "coefficient": ridge_udf("sums")})
    )
    return fitted.select(
        "market", inline_outer(arrays_zip("term", "coefficient")), "listings"
    )


def run_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one price model per market to compare price drivers across markets."""
    return fit_price_drivers(read_table(spark, data_dir, "listings"))
