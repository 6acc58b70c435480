"""Jobs that train models on price data. Each saves its fitted model in its ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwise.models import direction, outliers, profiles, volatility
from barwise.models.training import DEFAULT_CUTOFF, split_by_time
from barwise.plans.loading import load_histories, load_prices
from barwise.settings import BENCHMARK
from barwise.sources.tables import publish
from barwise.sources.workspace import materialise, resolve_output_dir

__all__ = [
    "risk_profile_clusters",
    "next_bar_direction_model",
    "volatility_forecast",
    "learned_anomaly_scores",
]


def risk_profile_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group stocks into five clusters by return, volatility and drawdown.

    Writes each cluster's centre and size to the ``risk_profiles`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    clustered = profiles.cluster_profiles(
        profiles.compute_profile_scores(load_histories(spark, data_dir))
    )
    publish(profiles.compute_cluster_centres(clustered), f"{output_dir}/risk_profiles")
    return clustered


def next_bar_direction_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a next-bar direction classifier on bars before ``cutoff``, and score the later bars.

    Writes the model to ``direction_models``, its predictions to ``direction_predictions``, and
    the test ROC AUC and log loss of the model and baselines to ``direction_metrics``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    examples = direction.examples(load_histories(spark, data_dir))
    training, test = split_by_time(examples, direction.FEATURES, cutoff)
    scored = direction.predict(training, test, f"{output_dir}/direction_models")
    predictions = publish(scored, f"{output_dir}/direction_predictions")
    metrics = direction.evaluate(predictions, direction.compute_base_rate(training))
    publish(metrics, f"{output_dir}/direction_metrics")
    return predictions.drop("daily_return", "model_path")


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a 30-bar forward volatility model on bars before ``cutoff``, and score the later bars.

    Writes the model to ``volatility_models``, its forecasts to ``volatility_forecasts``, and the
    test error of the model and the trailing volatility baseline to ``volatility_metrics``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    examples = volatility.examples(load_histories(spark, data_dir))
    training, test = split_by_time(examples, volatility.FEATURES, cutoff)
    scored = volatility.predict(training, test, f"{output_dir}/volatility_models")
    forecasts = publish(scored, f"{output_dir}/volatility_forecasts")
    publish(volatility.evaluate(forecasts), f"{output_dir}/volatility_metrics")
    return forecasts.drop("model_path")


def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Score each stock bar for anomalous return, range and volume relative to the market.

    Writes the fitted means and covariances to the ``ordinary_bars`` table.
    """
    prices = load_prices(spark, data_dir)
    features = materialise(outliers.compute_bar_features(prices, benchmark))
    model = outliers.fit(features)
    publish(
        model.as_table(spark), f"{resolve_output_dir(spark, output_dir)}/ordinary_bars"
    )
    return outliers.score(features, model)
