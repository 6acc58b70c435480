"""Outlier detection for bars using Mahalanobis distance.

The features are a bar's return, range, volume and market return, each normalised per stock.
A multivariate Gaussian captures their covariance, so a large move on heavy volume in a falling
market is less anomalous than the same move on a quiet day. The market return is only a
conditioning variable: a bar that merely follows a market crash is not an outlier.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.folds import named_struct
from barwise.functions.numeric import clip_to_limit, finite_or_null
from barwise.functions.windows import full_series_window
from barwise.operators.panel import to_partitioned_histories
from barwise.operators.returns import compute_stock_returns
from barwise.settings import BENCHMARK

STOCK_FEATURES = ("return", "range", "volume")
FEATURES = (*STOCK_FEATURES, "market_move")
# The 99.9th percentile of Mahalanobis distance for a three-dimensional Gaussian.
OUTLIER_DISTANCE_THRESHOLD = 4.03

# Floor on a stock's mean absolute return, so that constant prices have a nonzero scale.
_MIN_MOVE = 1e-3
# Clip returns to this limit when computing the mean absolute return.
_LARGE_MOVE = 0.1
_MIN_RATIO = 0.01
_RIDGE = 1e-4


@dataclass(frozen=True)
class InlierDistribution:
    """The feature mean and covariance of inlier bars."""

    mean: np.ndarray
    covariance: np.ndarray

    def contributions(self) -> list[Column]:
        """Return each stock feature's term of the squared distance, given the market return."""
        covariance = self.covariance + _RIDGE * np.eye(len(FEATURES))
        precision = np.linalg.inv(covariance)[:-1, :-1].tolist()
        *stock_offsets, market_offset = (
            F.col(name) - mean for name, mean in zip(FEATURES, self.mean.tolist())
        )
        slopes = (covariance[:-1, -1] / covariance[-1, -1]).tolist()
        residuals = [
            offset - slope * market_offset
            for offset, slope in zip(stock_offsets, slopes, strict=True)
        ]
        return [
            residual
            * sum(weight * other for weight, other in zip(row, residuals, strict=True))
            for residual, row in zip(residuals, precision, strict=True)
        ]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its mean and its row of the covariance matrix."""
        rows = zip(FEATURES, self.mean.tolist(), self.covariance.tolist(), strict=True)
        entries = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
        return spark.tvf.inline(entries).toDF("feature", "mean", "covariances")


def _scale_move(daily_return: Column) -> Column:
    mean_abs_return = F.avg(F.abs(clip_to_limit(daily_return, _LARGE_MOVE))).over(
        full_series_window()
    )
    # asinh is logarithmic in the tails, which keeps a single bad price from dominating.
    return F.asinh(daily_return / F.greatest(mean_abs_return, F.lit(_MIN_MOVE)) / 2.5)


def _scale_log_ratio(value: Column) -> Column:
    geometric_mean = F.exp(F.avg(F.log(value)).over(full_series_window()))
    ratio = F.try_divide(F.when(value >= 0, value), geometric_mean)
    # A trading halt (zero volume or range) is anomalous, but should not outscore an extreme price.
    return F.asinh(F.log(ratio + _MIN_RATIO))


def compute_bar_features(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute features for every stock bar, filling undefined ones with the neutral value 0."""
    bars = compute_stock_returns(
        to_partitioned_histories(prices, "high", "low", "volume"), benchmark
    )
    features = bars.select(
        "date",
        "ticker",
        _scale_move(F.col("daily_return")).alias("return"),
        _scale_log_ratio(
            F.abs(F.try_divide(F.col("high") - F.col("low"), "close"))
        ).alias("range"),
        _scale_log_ratio(F.col("volume")).alias("volume"),
        _scale_move(F.col("benchmark_return")).alias("market_move"),
    )
    return features.withColumns(
        {name: F.zeroifnull(finite_or_null(F.col(name))) for name in FEATURES}
    )


def fit(features: DataFrame, refits: int = 2) -> InlierDistribution:
    """Fit on all bars, then refit without the detected outliers, which could mask others."""
    model = _compute_moments(features)
    for _ in range(refits):
        model = _compute_moments(
            features.where(sum(model.contributions()) <= OUTLIER_DISTANCE_THRESHOLD**2)
        )
    return model


def _compute_moments(features: DataFrame) -> InlierDistribution:
    covariances = (
        F.covar_pop(a, b) for a, b in combinations_with_replacement(FEATURES, 2)
    )
    row = features.agg(*map(F.avg, FEATURES), *covariances).first()
    mean, upper_triangle = np.split(
        np.nan_to_num(np.array(row, dtype=float)), [len(FEATURES)]
    )
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[np.triu_indices(len(FEATURES))] = upper_triangle
    return InlierDistribution(mean, covariance + np.triu(covariance, 1).T)


def score(features: DataFrame, model: InlierDistribution) -> DataFrame:
    """Return each bar's Mahalanobis distance, outlier flag and top contributing feature."""
    contributions = features.withColumns(
        dict(zip(STOCK_FEATURES, model.contributions(), strict=True))
    )
    distance = F.sqrt(F.abs(sum(map(F.col, STOCK_FEATURES))))
    contribution_structs = (
        named_struct(part=F.col(name), feature=F.lit(name)) for name in STOCK_FEATURES
    )
    return contributions.select(
        "date",
        "ticker",
        distance.alias("anomaly_score"),
        (distance > OUTLIER_DISTANCE_THRESHOLD).alias("is_unusual"),
        F.greatest(*contribution_structs)["feature"].alias("main_cause"),
    )
