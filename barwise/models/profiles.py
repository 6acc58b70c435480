"""Clustering of stocks by return, volatility and drawdown."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.ranking import rank_values
from barwise.operators.summary import compute_stock_metrics
from barwise.settings import MIN_SHARED_RETURNS
from barwise.sources.workspace import materialise

SCORE_METRICS = {
    "return_score": "annualised_return_pct",
    "volatility_score": "annualised_volatility_pct",
    "drawdown_score": "max_drawdown_pct",
}


def compute_profile_scores(histories: DataFrame) -> DataFrame:
    """Convert each metric to a percentile rank: the fraction of stocks with a smaller value.

    Ranking puts the metrics on one scale and keeps outliers from forming singleton clusters.
    """
    performance = compute_stock_metrics(histories)
    metric_columns = (
        F.col(metric).alias(score) for score, metric in SCORE_METRICS.items()
    )
    metrics = materialise(performance.select("ticker", "n_returns", *metric_columns))
    eligible = metrics.where(F.col("n_returns") >= MIN_SHARED_RETURNS).dropna()
    values = eligible.unpivot("ticker", list(SCORE_METRICS), "score", "value")
    ranked = values.join(
        rank_values(values, F.col("value"), ["score"]), ["score", "value"]
    )
    percentile_rank = F.try_divide(F.max("n_below"), F.lit(eligible.count()))
    return (
        ranked.groupBy("ticker")
        .pivot("score", list(SCORE_METRICS))
        .agg(percentile_rank)
    )


def cluster_profiles(
    scores: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` by running k-means to convergence."""
    points = materialise(scores).withColumn(
        "features", array_to_vector(F.array(*SCORE_METRICS))
    )
    if points.isEmpty():
        return points.drop("features").withColumn("cluster_id", F.lit(0))
    estimator = KMeans(
        predictionCol="cluster_id", k=n_clusters, seed=seed, maxIter=200, tol=1e-3
    )
    return estimator.fit(points).transform(points).drop("features")


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean scores."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_stocks"),
        *(F.avg(score).alias(score) for score in SCORE_METRICS)
    )
