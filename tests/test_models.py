"""Test approximations and ML models against exact results, optimality and holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from barwise.jobs import sql_statements
from barwise.models import allocation, direction, profiles, volatility
from barwise.operators.panel import to_histories
from barwise.operators.sketches import QUANTILES
from barwise.plans import audits, learning, market, watchlists
from barwise.plans.loading import load_histories, load_members
from barwise.sources.inputs import read_input
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    day,
    read_published_table,
    compute_daily_returns,
    run_sql,
    get_sample_dir,
    load_watchlist_tickers,
)

SQL = sql_statements()


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    returns = compute_daily_returns(data_dir).stack().droplevel("ticker")
    returns_by_month = dict(
        list(returns.groupby(lambda bar_date: bar_date.replace(day=1)))
    )
    estimates = market.approx_return_quantiles(spark, data_dir).collect()
    assert sorted(row["month_start"] for row in estimates) == sorted(returns_by_month)
    for row in estimates:
        values = returns_by_month[row["month_start"]]
        assert row["n_returns"] == len(values)
        for name, q in QUANTILES.items():
            min_rank = (values < row[name]).sum() + 1
            max_rank = (values <= row[name]).sum()
            tol = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= q * len(values) <= max_rank + tol
            )


def test_approx_feed_coverage_is_close_to_exact_counts(spark, data_dir):
    exact_sql = """
        WITH seen AS (
            SELECT fetched_at::DATE AS day, symbol,
                   (symbol, (bar_time + INTERVAL 330 MINUTE)::DATE) AS bar
            FROM vendor_bars WHERE symbol <> '' AND bar_time IS NOT NULL
        )
        SELECT fetch_date, count(DISTINCT symbol) FILTER (day = fetch_date),
               count(DISTINCT bar) FILTER (day = fetch_date),
               count(DISTINCT symbol), count(DISTINCT bar)
        FROM (SELECT DISTINCT day AS fetch_date FROM seen) JOIN seen ON day <= fetch_date
        GROUP BY fetch_date ORDER BY fetch_date"""
    expected = run_sql(exact_sql, data_dir).to_pandas().set_index("fetch_date")
    actual = (
        audits.approx_feed_coverage(spark, data_dir).toPandas().set_index("fetch_date")
    )
    assert sorted(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual.sort_index(), expected, rtol=0.03)


def check_minimum_variance(result, data_dir):
    """Assert optimality: each asset's covariance with the portfolio is >= portfolio variance."""
    returns = compute_daily_returns(data_dir, with_indexes=True)
    members = load_watchlist_tickers(data_dir, returns.columns)
    samples = {key: returns[tickers].dropna() for key, tickers in members.items()}
    portfolios = dict(
        list(result.toPandas().sort_values("ticker").groupby("watchlist_id"))
    )
    assert portfolios.keys() == {
        key for key, sample in samples.items() if len(sample) >= 60
    }
    for key, pdf in portfolios.items():
        weights = pdf["weight"].to_numpy()
        assert pdf["ticker"].tolist() == members[key] and set(pdf["n_dates"]) == {
            len(samples[key])
        }
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        covariances = (
            samples[key].cov().to_numpy() + 1e-6 * np.eye(len(pdf))
        ) @ weights
        assert covariances.min() >= (1 - 1e-4) * (weights @ covariances)
        np.testing.assert_allclose(
            pdf["annualised_volatility"], np.sqrt(252 * weights @ covariances)
        )


def test_minimum_variance_weights(spark, data_dir):
    check_minimum_variance(
        watchlists.minimum_variance_weights(spark, data_dir), data_dir
    )


def test_minimum_variance_weights_with_watchlists_split_into_blocks(spark, data_dir):
    histories = load_histories(spark, data_dir)
    members = load_members(spark, data_dir)
    check_minimum_variance(
        allocation.minimum_variance_weights(histories, members, 4), data_dir
    )


def test_large_uncorrelated_watchlist_has_all_positive_weights(spark, tmp_path):
    closes = np.cumprod(
        1 + np.random.default_rng(3).normal(0, 0.02, (3000, 81)), axis=1
    )
    series = {f"T{n:04}": row for n, row in enumerate(closes)}
    member_rows = [
        (1, ticker, position) for position, ticker in enumerate(series, start=1)
    ]
    data_dir = write_tables(
        tmp_path,
        {"price_bars": make_bar_rows(series), "watchlist_members": member_rows},
    )
    histories = load_histories(spark, data_dir)
    members = load_members(spark, data_dir)
    weights = allocation.minimum_variance_weights(histories, members, block_size=300)
    check_minimum_variance(weights, data_dir)
    assert weights.where("weight > 0").count() == 3000


def test_risk_profiles_are_compact_clusters_of_rank_scores(spark, data_dir, tmp_path):
    result = learning.risk_profile_clusters(spark, data_dir, output_dir=str(tmp_path))
    stocks = result.toPandas().set_index("ticker").sort_index()
    scores = stocks[list(profiles.SCORE_METRICS)]
    cluster_ids = stocks["cluster_id"]

    summary, scatter = (
        run_sql(SQL[name], data_dir).to_pandas().set_index("ticker")
        for name in ("summary_table", "risk_return_scatter")
    )
    metrics = summary.join(scatter["annualised_return_pct"])[
        list(profiles.SCORE_METRICS.values())
    ]
    eligible = metrics.sort_index()[
        compute_daily_returns(data_dir).count() >= 60
    ].dropna()
    np.testing.assert_allclose(
        scores, (eligible.rank(method="min") - 1) / len(eligible)
    )

    centroids = scores.groupby(cluster_ids).mean()
    distances = ((scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (centroids.index[distances.argmin(axis=1)] == cluster_ids).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.45 * ((scores - scores.mean()) ** 2).to_numpy().sum()
    )
    saved = (
        read_published_table(spark, tmp_path, "risk_profiles")
        .toPandas()
        .sort_values("cluster_id")
    )
    np.testing.assert_allclose(saved[centroids.columns], centroids)
    assert saved["n_stocks"].tolist() == scores.groupby(cluster_ids).size().tolist()


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_direction_model_performs_on_par_with_baselines(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    holdout_sql = f"""
        SELECT date, ticker, lead(daily_return) OVER w > 0 AS went_up, daily_return
        FROM ({SQL["returns_table"]}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
        QUALIFY row_number() OVER w >= 50 AND daily_return IS NOT NULL AND went_up IS NOT NULL
            AND date >= '2025-01-01'"""
    expected = run_sql(holdout_sql, data_dir)
    result = learning.next_bar_direction_model(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        result.drop("probability_up"), expected.drop_columns("daily_return")
    )

    predictions = result.toPandas().merge(expected.to_pandas())
    labels = predictions["went_up"]
    prob_up = predictions["probability_up"]
    baseline, model = sorted(
        read_published_table(spark, tmp_path, "direction_metrics").collect()
    )
    assert model["roc_area"] == pytest.approx(roc_area(labels, prob_up))
    assert baseline["roc_area"] == pytest.approx(
        roc_area(labels, predictions["daily_return"])
    )
    assert model["log_loss"] == pytest.approx(
        -np.log(prob_up.where(labels, 1 - prob_up)).mean()
    )
    assert model["roc_area"] >= baseline["roc_area"] - 0.01
    assert model["log_loss"] <= baseline["log_loss"]
    path = read_published_table(spark, tmp_path, "direction_predictions").first()[
        "model_path"
    ]
    assert LogisticRegressionModel.load(path).numFeatures == len(direction.FEATURES)


def test_volatility_forecast_outperforms_trailing_baseline(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    holdout_sql = f"""
        SELECT date, ticker, rolling_volatility_30d AS trailing_volatility,
               lead(rolling_volatility_30d, 30) OVER w AS realised_volatility
        FROM ({SQL["risk_table"]}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
        QUALIFY trailing_volatility + realised_volatility IS NOT NULL AND date >= '2025-01-01'"""
    result = learning.volatility_forecast(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(result.drop("forecast_volatility"), run_sql(holdout_sql, data_dir))

    pdf = result.toPandas()
    predictions = pdf[["trailing_volatility", "forecast_volatility"]]
    baseline_error, forecast_error = (
        predictions.sub(pdf["realised_volatility"], axis=0).abs().median()
    )
    assert forecast_error <= 0.95 * baseline_error and predictions.min(axis=None) >= 0
    metrics = sorted(
        read_published_table(spark, tmp_path, "volatility_metrics").collect()
    )
    errors = [row["median_absolute_error"] for row in metrics]
    assert errors == pytest.approx([baseline_error, forecast_error], rel=0.01)


@pytest.mark.parametrize("model", [direction, volatility])
def test_features_have_no_lookahead_bias(spark, awkward_dir, model):
    prices = read_input(spark, awkward_dir, "price_bars")
    cutoff = date(2024, 6, 3)
    perturbed_close = F.when(
        F.col("date") > cutoff, F.col("close") * F.dayofmonth("date")
    )

    def build_features(df):
        examples = model.examples(to_histories(df)).where(F.col("date") <= cutoff)
        return examples.select("date", "ticker", *model.FEATURES)

    perturbed_prices = prices.withColumn("close", F.coalesce(perturbed_close, "close"))
    assert_same_rows(
        build_features(perturbed_prices), build_features(prices), tolerance=0
    )


@pytest.mark.parametrize("cutoff", [day(1), day(100)], ids=["no past", "a flat past"])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, cutoff):
    data_dir = write_tables(
        tmp_path, {"price_bars": make_bar_rows({"FLAT": [5] * 150})}
    )
    predictions = learning.next_bar_direction_model(
        spark, data_dir, cutoff=cutoff
    ).toPandas()
    assert (
        len(predictions)
        and predictions["probability_up"].between(0, 1, "neither").all()
    )
    forecasts = learning.volatility_forecast(spark, data_dir, cutoff=cutoff).toPandas()
    assert len(forecasts) and forecasts["forecast_volatility"].between(0, 1e-9).all()


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng, n_bars = np.random.default_rng(9), 300
    rows = []
    for ticker in ("^IDX", "A", "B", "C"):
        returns = rng.normal(0, 0.01, n_bars)
        ranges = rng.lognormal(-4, 0.2, n_bars)
        volumes = rng.lognormal(12, 0.3, n_bars)
        returns[100] += 0.3 * (ticker == "A")
        ranges[150] *= 15 if ticker == "B" else 1
        volumes[200] *= 80 if ticker == "C" else 1
        for n, close in enumerate(100 * np.cumprod(1 + returns)):
            high = close * (1 + ranges[n])
            rows.append(
                (day(n + 1), ticker, close, high, close, close, int(volumes[n]))
            )
    data_dir = write_tables(tmp_path, {"price_bars": rows})

    scores = learning.learned_anomaly_scores(spark, data_dir).toPandas()
    top = scores.nlargest(3, "anomaly_score")[
        ["ticker", "date", "main_cause", "is_unusual"]
    ]
    assert sorted(top.itertuples(index=False)) == [
        ("A", day(101), "return", True),
        ("B", day(151), "range", True),
        ("C", day(201), "volume", True),
    ]
    assert scores["is_unusual"].mean() < 0.01


def test_only_diverging_stock_is_flagged_in_market_crash(spark, tmp_path):
    rng = np.random.default_rng(10)
    market_returns = rng.normal(0, 0.01, 300)
    market_returns[200] = -0.12
    returns = {f"S{n}": market_returns + rng.normal(0, 0.01, 300) for n in range(30)}
    returns["S0"][200], returns["^IDX"] = 0.05, market_returns
    series = {
        ticker: 100 * np.cumprod(1 + values) for ticker, values in returns.items()
    }
    data_dir = write_tables(tmp_path, {"price_bars": make_bar_rows(series)})
    scores = learning.learned_anomaly_scores(spark, data_dir)
    flagged = scores.where(F.col("is_unusual") & (F.col("date") == day(201)))
    assert flagged.select("ticker", "main_cause").collect() == [("S0", "return")]


def test_every_stock_bar_gets_finite_anomaly_score(spark, awkward_dir, tmp_path):
    scores = learning.learned_anomaly_scores(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    key = ["date", "ticker"]
    assert_same_rows(
        scores.select(key), run_sql(SQL["risk_table"], awkward_dir).select(key)
    )
    assert np.isfinite(scores.toPandas()["anomaly_score"]).all()
    assert read_published_table(spark, tmp_path, "ordinary_bars").count() == 4
