"""Watchlist summaries as aggregate metrics, text digests and LLM commentary requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import day_of, heading_date
from barwise.functions.labels import rsi_zone
from barwise.functions.text import format_metrics_line
from barwise.operators.watchlists import join_to_members

# Commentary generation settings.
MAX_WORDS = 150
MAX_TOKENS = 400
TEMPERATURE = 0.3

SYSTEM_MESSAGE = "Act as an experienced equity analyst. Use only the figures supplied to you, and nothing else."
USER_MESSAGE_TEMPLATE = (
    "Here are the latest figures for the stocks on one watchlist:\n\n%s\n\n"
    f"In at most {MAX_WORDS} words, write today's commentary. Describe the market's mood, name "
    "the best performer and give the reason, point out warning signs such as overbought, "
    "oversold or bearish stocks, and end with one practical observation. Quote concrete numbers "
    "and leave out boilerplate caveats."
)


def build_briefings(summary: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate MACD, RSI and scorecard signal counts and the top performer for each watchlist."""
    zone = rsi_zone(F.col("current_rsi"))
    return_pct = F.col("return_1y_pct")
    top_performer = F.min(
        F.when(return_pct.isNotNull(), F.struct(-return_pct, "ticker", return_pct))
    )
    return (
        join_to_members(members, summary)
        .groupBy("watchlist_id")
        .agg(
            F.count("*").alias("n_stocks"),
            F.count_if(F.col("macd_signal") == "Bullish").alias("n_bullish"),
            F.count_if(zone == "overbought").alias("n_overbought"),
            F.count_if(zone == "oversold").alias("n_oversold"),
            F.count_if(F.col("signal_scorecard") == "BUY").alias("n_buy"),
            F.count_if(F.col("signal_scorecard") == "SELL").alias("n_sell"),
            top_performer["ticker"].alias("standout_ticker"),
            top_performer["return_1y_pct"].alias("standout_return_pct"),
        )
    )


def fallback_text() -> Column:
    """Format a ``build_briefings`` row as templated text, for when there is no LLM commentary."""
    counts_text = F.format_string(
        "MACD is bullish on %d of %d stocks. %d overbought, %d oversold; %d BUY and %d SELL.",
        *("n_bullish", "n_stocks", "n_overbought", "n_oversold", "n_buy", "n_sell"),
    )
    top_performer_text = F.format_string(
        "%s has the best one-year return, %.2f%%.",
        "standout_ticker",
        "standout_return_pct",
    )
    return F.concat_ws(
        " ",
        counts_text,
        F.when(F.col("standout_ticker").isNotNull(), top_performer_text),
    )


def build_digests(summary: DataFrame, members: DataFrame) -> DataFrame:
    """Build each watchlist's text digest in list order, formatting each stock's line only once."""
    lines = join_to_members(
        members, summary.select("ticker", format_metrics_line().alias("line"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    return lines.groupBy("watchlist_id").agg(
        F.count("*").alias("n_stocks"), F.array_join(sorted_lines, "\n").alias("digest")
    )


def commentary_requests(
    summary: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Build one LLM request per watchlist from its digest, without sending it."""
    return build_digests(summary, members).select(
        "watchlist_id",
        heading_date(day_of(as_of)).alias("heading_date"),
        "digest",
        F.lit(SYSTEM_MESSAGE).alias("system_message"),
        F.format_string(USER_MESSAGE_TEMPLATE, "digest").alias("user_message"),
        F.lit(MAX_TOKENS).alias("max_tokens"),
        F.lit(TEMPERATURE).alias("temperature"),
    )


def build_request_body() -> Column:
    """Build a chat-completion API payload from a request row."""
    messages = F.array(
        *(
            F.struct(
                F.lit(role).alias("role"), F.col(f"{role}_message").alias("content")
            )
            for role in ("system", "user")
        )
    )
    return F.struct(messages.alias("messages"), "max_tokens", "temperature")


def to_documents(requests: DataFrame) -> DataFrame:
    """Convert requests to nested documents with a ready-to-send ``body``."""
    return requests.select(
        "watchlist_id", "heading_date", "digest", build_request_body().alias("body")
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents into request rows. This is the inverse of ``to_documents``."""
    contents = F.col("body.messages.content")
    return documents.select(
        "*",
        contents[0].alias("system_message"),
        contents[1].alias("user_message"),
        "body.max_tokens",
        "body.temperature",
    ).drop("body")
