"""A forecast of each stock's volatility over its next 30 bars.

The model is a log-log regression on mean absolute returns over several horizons (Corsi, 2009).
This captures mean reversion, which trailing volatility alone does not.
"""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.finance import annualised_deviation
from barwise.functions.numeric import clip_to_limit, finite_or_null
from barwise.functions.windows import date_ordered_window, expanding_window
from barwise.models.training import fit_and_save
from barwise.operators.panel import filter_stocks
from barwise.operators.returns import to_return_bars
from barwise.operators.risk import with_rolling_volatility
from barwise.operators.rolling import trailing_sum, with_trailing_sums
from barwise.settings import VOLATILITY_WINDOW

FEATURES = ("log_trailing", "log_short", "log_medium", "log_long")

_HORIZONS = {"log_short": 10, "log_medium": VOLATILITY_WINDOW}
# Clip returns to this limit, or one bad price would dominate the estimate for 30 bars.
_LARGE_MOVE = 0.1
# Added before taking logarithms, because a constant price has zero volatility.
_LOG_OFFSET = 0.01
# Labels this far from a stock's long-run level, in log space, are shocks or trading halts. They
# are unpredictable and would bias the fit for normal bars, so they are downweighted.
_SHOCK = 1.0


def _to_log(volatility: Column) -> Column:
    return F.log(volatility + _LOG_OFFSET)


def _from_log(log_volatility: Column) -> Column:
    return F.greatest(finite_or_null(F.exp(log_volatility)) - _LOG_OFFSET, F.lit(0.0))


def examples(histories: DataFrame) -> DataFrame:
    """Return stock bars with trailing and forward realised volatility, and historical features."""
    bars = to_return_bars(filter_stocks(histories))
    abs_returns = bars.withColumn(
        "size", F.abs(clip_to_limit(F.col("daily_return"), _LARGE_MOVE))
    )
    rolling_stats = with_rolling_volatility(
        with_trailing_sums(abs_returns, ["size"], _HORIZONS.values())
    )
    mean_abs_returns = {
        name: trailing_sum("size", horizon) / horizon
        for name, horizon in _HORIZONS.items()
    }
    mean_abs_returns["log_long"] = F.avg("size").over(expanding_window())
    features = rolling_stats.select(
        "date",
        "ticker",
        F.col("volatility").alias("trailing_volatility"),
        F.lead("volatility", VOLATILITY_WINDOW)
        .over(date_ordered_window())
        .alias("realised_volatility"),
        F.lead("date", VOLATILITY_WINDOW)
        .over(date_ordered_window())
        .alias("outcome_date"),
        _to_log(F.col("volatility")).alias("log_trailing"),
        *(
            _to_log(annualised_deviation(mean)).alias(name)
            for name, mean in mean_abs_returns.items()
        ),
    )
    return features.dropna(subset=["trailing_volatility", "realised_volatility"])


def predict(training: DataFrame, test: DataFrame, model_dir: str) -> DataFrame:
    """Forecast each test example, falling back to trailing volatility without training data."""
    forecast = F.col("trailing_volatility")
    path = None
    if not training.isEmpty():
        label = _to_log(F.col("realised_volatility"))
        weight = F.when(F.abs(label - F.col("log_long")) < _SHOCK, 1.0).otherwise(1e-3)
        labelled = training.withColumns({"label": label, "weight": weight})
        estimator = GeneralizedLinearRegression(regParam=1e-4, weightCol="weight")
        model, path = fit_and_save(estimator, labelled, model_dir)
        test = model.transform(test)
        forecast = _from_log(F.col("prediction"))
    return test.select(
        "date",
        "ticker",
        "trailing_volatility",
        "realised_volatility",
        forecast.alias("forecast_volatility"),
        F.lit(path).cast("string").alias("model_path"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the median and mean absolute error of the forecast and the trailing baseline."""
    predictors = [
        F.col("forecast_volatility").alias("model"),
        F.col("trailing_volatility").alias("baseline"),
    ]
    error = F.abs(F.col("forecast") - F.col("realised_volatility"))
    forecasts = predictions.unpivot(
        "realised_volatility", predictors, "predictor", "forecast"
    )
    return forecasts.groupBy("predictor").agg(
        F.count("*").alias("n_examples"),
        F.percentile_approx(error, 0.5).alias("median_absolute_error"),
        F.avg(error).alias("mean_absolute_error"),
    )
