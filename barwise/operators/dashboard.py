"""Datasets for the dashboard's KPI cards, charts and date slicer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import in_range
from barwise.functions.finance import compound_return, rebase_price
from barwise.functions.series import first_element, nth_from_end
from barwise.operators.panel import date_span, filter_stocks
from barwise.operators.ranking import LEVELS_PER_BAND, with_sum_below
from barwise.operators.returns import (
    compute_benchmark_returns,
    to_return_bars,
    with_benchmark,
)
from barwise.operators.skew import salted_join
from barwise.operators.watchlists import deduplicate_members
from barwise.settings import BENCHMARK
from barwise.sources.workspace import materialise

CARD_COLUMNS = (
    "ticker",
    "current_price",
    "return_1y_pct",
    "signal_scorecard",
    "last_rebased",
)
OVERLAY_COLUMNS = ("ticker", "date", "bb_upper", "bb_lower", "ma_50", "ma_200")


def build_kpi_cards(
    summary: DataFrame, histories: DataFrame, members: DataFrame
) -> DataFrame:
    """Build one card per member stock, numbered in watchlist order, with its last rebased price."""
    card_members = materialise(
        deduplicate_members(members).join(summary.select("ticker"), "ticker", "semi")
    )
    position = F.col("position")
    closes = F.col("bars.close")
    ranking_cols = {
        "value": position,
        "band": F.floor(position / LEVELS_PER_BAND),
        "amount": F.lit(1),
    }
    numbered = with_sum_below(card_members.withColumns(ranking_cols), ["watchlist_id"])
    card_no = (F.col("below") + 1).cast("int").alias("card_no")
    numbered = materialise(numbered.select("watchlist_id", card_no, "ticker"))
    last_rebased = rebase_price(nth_from_end(closes), first_element(closes)).alias(
        "last_rebased"
    )
    metrics = summary.join(histories.select("ticker", last_rebased), "ticker").select(
        *CARD_COLUMNS
    )
    cards = salted_join(numbered, metrics, ["ticker"], spread_by="watchlist_id")
    return cards.select("watchlist_id", "card_no", *CARD_COLUMNS)


def _filter_requested_tickers(df: DataFrame, requests: DataFrame) -> DataFrame:
    return df.join(requests.select("ticker").distinct(), "ticker", "semi")


def get_requested_rows(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Return the rows matching each chart request's ticker and date range.

    The filter is applied after metrics are computed, so values do not depend on the requested range.
    """
    joined = salted_join(requests, table, ["ticker"], spread_by="request_id")
    return joined.where(in_range(F.col("date"), F.col("start_date"), F.col("end_date")))


def build_technical_charts(requests: DataFrame, technicals: DataFrame) -> DataFrame:
    """Return the Bollinger bands and moving averages for each request."""
    requested_technicals = _filter_requested_tickers(technicals, requests)
    return get_requested_rows(requests, requested_technicals).select(
        "request_id", *OVERLAY_COLUMNS
    )


def summarise_slices(
    requests: DataFrame, histories: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute bar count, compounded return and mean alpha per request, including empty slices."""
    return_bars = to_return_bars(
        _filter_requested_tickers(filter_stocks(histories), requests)
    )
    requested_rows = get_requested_rows(
        requests,
        with_benchmark(return_bars, compute_benchmark_returns(histories, benchmark)),
    )
    summaries = requested_rows.groupBy("request_id").agg(
        F.count("*").alias("n_bars"),
        *date_span(),
        compound_return(F.col("daily_return")).alias("period_return"),
        F.avg("alpha").alias("mean_alpha"),
    )
    return (
        requests.select("request_id")
        .join(summaries, "request_id", "left")
        .fillna(0, ["n_bars"])
    )
