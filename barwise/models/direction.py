"""Logistic regression model that predicts whether a stock's next return is positive."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.folds import named_struct
from barwise.functions.numeric import clip_to_limit, fraction_true
from barwise.functions.windows import date_ordered_window, expanding_window
from barwise.models.training import fit_and_save
from barwise.operators.indicators import with_momentum
from barwise.operators.panel import filter_stocks
from barwise.operators.ranking import with_sum_below
from barwise.operators.returns import to_return_bars

FIRST_BAR = 50
FEATURES = ("move", "scaled_move", "continuation", "is_flat", "rsi_tilt", "macd_tilt")

# Clip returns to this limit. Larger ones are mostly bad prices and add no predictive signal.
_LARGE_MOVE = 0.05
# Number of bars at which a stock's return autocorrelation gets a shrinkage weight of 0.5.
_SHRINKAGE_PRIOR_COUNT = 100
_MIN_PROBABILITY = 1e-3


def examples(histories: DataFrame) -> DataFrame:
    """Return stock bars with the ``went_up`` label and bounded features with no look-ahead."""
    daily_return = F.col("daily_return")
    clipped_return = F.col("move")
    bar_no = F.col("bar_no")
    window = expanding_window()
    returns = to_return_bars(filter_stocks(histories)).withColumn(
        "move", clip_to_limit(daily_return, _LARGE_MOVE)
    )
    bars = returns.withColumn(
        "echo", clipped_return * F.lag(clipped_return).over(date_ordered_window())
    ).withColumns(
        {
            "typical_move": F.avg(F.abs(clipped_return)).over(window),
            "tendency": F.try_divide(
                F.sum("echo").over(window),
                F.sum(clipped_return * clipped_return).over(window),
            ),
            "went_up": F.lead(daily_return).over(date_ordered_window()) > 0,
            "outcome_date": F.lead("date").over(date_ordered_window()),
        }
    )
    scaled_return = clip_to_limit(F.try_divide(clipped_return, "typical_move"), 3)
    features = {
        "move": clipped_return,
        "scaled_move": scaled_return,
        "continuation": scaled_return
        * F.col("tendency")
        * bar_no
        / (bar_no + _SHRINKAGE_PRIOR_COUNT),
        "is_flat": (daily_return == 0).cast("double"),
        "rsi_tilt": F.col("rsi_14") / 50 - 1,
        "macd_tilt": clip_to_limit(
            F.try_divide("macd_hist", F.abs("close") * F.col("typical_move")), 3
        ),
    }
    return (
        with_momentum(bars)
        .where(
            (bar_no >= FIRST_BAR)
            & daily_return.isNotNull()
            & F.col("went_up").isNotNull()
        )
        .withColumns(
            {name: F.zeroifnull(feature) for name, feature in features.items()}
        )
        .select("date", "ticker", daily_return, "went_up", "outcome_date", *FEATURES)
    )


def compute_base_rate(training: DataFrame) -> float | None:
    """Return the fraction of positive training labels, or ``None`` if the training set is empty."""
    return training.agg(fraction_true(F.col("went_up"))).first()[0]


def predict(training: DataFrame, test: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``probability_up`` for each test example, defaulting to 0.5 without training data."""
    probability, path = F.lit(0.5), None
    if not training.isEmpty():
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50)
        labelled = training.withColumn("label", F.col("went_up").cast("double"))
        model, path = fit_and_save(estimator, labelled, model_dir)
        test = model.transform(test)
        probability = vector_to_array(F.col("probability"))[1]
    return test.withColumn("probability_up", probability).select(
        "date",
        "ticker",
        "went_up",
        _clip_probability(F.col("probability_up")).alias("probability_up"),
        "daily_return",
        F.lit(path).cast("string").alias("model_path"),
    )


def evaluate(predictions: DataFrame, base_rate: float | None) -> DataFrame:
    """Compute ROC AUC and log loss for the ``model`` and a ``baseline``.

    The baseline ranks bars by their own return and always predicts the probability ``base_rate``.
    """
    went_up = F.col("went_up")
    model_prob = F.col("probability_up")
    baseline_prob = _clip_probability(F.lit(0.5 if base_rate is None else base_rate))
    # Centre on zero so that probabilities clustered near 0.5 spread across many ranking buckets.
    predictors = F.array(
        named_struct(
            predictor=F.lit("model"), value=model_prob - 0.5, chance=model_prob
        ),
        named_struct(
            predictor=F.lit("baseline"),
            value=F.col("daily_return"),
            chance=baseline_prob,
        ),
    )
    loss = -F.log(F.when(went_up, F.col("chance")).otherwise(1 - F.col("chance")))
    scored = predictions.select(went_up, F.inline(predictors))
    score_totals = scored.groupBy("predictor", "value").agg(
        F.count_if(went_up).alias("n_up"),
        F.count_if(~went_up).alias("amount"),
        F.sum(loss).alias("loss"),
    )
    # ROC AUC is the probability that a positive example outscores a negative one; ties count half.
    u_statistic = F.sum(F.col("n_up") * (F.col("below") + F.col("amount") / 2))
    n_positive = F.sum("n_up")
    n_negative = F.sum("amount")
    ranked = with_sum_below(score_totals, ["predictor"])
    return ranked.groupBy("predictor").agg(
        (n_positive + n_negative).alias("n_examples"),
        F.try_divide(u_statistic, n_positive.cast("double") * n_negative).alias(
            "roc_area"
        ),
        (F.sum("loss") / (n_positive + n_negative)).alias("log_loss"),
    )


def _clip_probability(probability: Column) -> Column:
    return 0.5 + clip_to_limit(probability - 0.5, 0.5 - _MIN_PROBABILITY)
