"""Fit a folded normal distribution to each category's amounts to refresh the category profiles."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    pandas_udf,
    percentile_approx,
)

from ledgerdock.codes import MIN_AMOUNT
from ledgerdock.functions.banking import is_below_min_amount
from ledgerdock.operators.sizes import coalesce_for_sketching

MIN_SAMPLE_SIZE = 30
QUANTILES = 250
QUANTILE_ACCURACY = 2_000


def fit_amount_profiles(transactions: DataFrame) -> DataFrame:
    """Estimate the mean and standard deviation parameters that best fit each category's amounts.

    Spark summarises each category as evenly spaced quantiles using a mergeable sketch. The fit minimises the
    Kolmogorov-Smirnov distance between the empirical and fitted CDFs, which is robust to outliers.
    """
    probabilities = expr(
        f"array({', '.join(f'{(rank + 0.5) / QUANTILES}D' for rank in range(QUANTILES))})"
    )
    quantiles_df = (
        coalesce_for_sketching(transactions)
        .where(isnotnull("merchant_category") & ~is_below_min_amount())
        .groupBy("merchant_category")
        .agg(
            count("*").alias("amounts"),
            percentile_approx(
                col("amount").cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .where(col("amounts") >= MIN_SAMPLE_SIZE)
    )
    fitted_df = quantiles_df.withColumn(
        "fit", _folded_normal_fit_udf(float(MIN_AMOUNT))("quantiles")
    )
    return fitted_df.select("merchant_category", "amounts", "fit.*")


def _folded_normal_fit_udf(min_amount: float):
    """Create a UDF that fits ascending quantiles. It is self-contained, so executors need only NumPy."""
    z = np.linspace(-6, 6, 2401)
    normal_cdf = np.array([(1 + math.erf(value / math.sqrt(2))) / 2 for value in z])

    def compute_ks_distances(
        points: np.ndarray, means: np.ndarray, stddevs: np.ndarray
    ) -> np.ndarray:
        mean, stddev = means[:, None], stddevs[:, None]
        upper, lower = (
            np.interp((bound - mean) / stddev, z, normal_cdf)
            for bound in (points, -points)
        )
        cdf = upper - lower
        cdf_left_limit = np.where(points > min_amount, cdf, 0)
        empirical_cdf = np.arange(len(points) + 1) / len(points)
        return np.maximum(
            empirical_cdf[1:] - cdf, cdf_left_limit - empirical_cdf[:-1]
        ).max(axis=1)

    def find_best_fit(points: np.ndarray) -> tuple[float, float]:
        # Coarse-to-fine grid search: shrink the search radius around the best candidates on each iteration.
        grid = np.meshgrid(
            np.unique([0, *points[::8]]), np.geomspace(1e-3, 2 * points[-1], 60)
        )
        means, stddevs = (axis.ravel() for axis in grid)
        offsets, log_scales = (
            axis.ravel()
            for axis in np.meshgrid(np.linspace(-1, 1, 7), np.linspace(-1, 1, 7))
        )
        for radius in np.geomspace(1, 0.01, 8):
            top_indices = np.argsort(
                compute_ks_distances(points, means, stddevs), kind="stable"
            )[:5, None]
            means = np.abs(
                means[top_indices] + radius * offsets * stddevs[top_indices]
            ).ravel()
            stddevs = (stddevs[top_indices] * np.exp(radius * log_scales)).ravel()
        best_index = compute_ks_distances(points, means, stddevs).argmin()
        return means[best_index], stddevs[best_index]

    @pandas_udf("fitted_mean double, fitted_stddev double")
    def fit(quantiles: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(find_best_fit, quantiles), columns=["fitted_mean", "fitted_stddev"]
        )

    return fit
