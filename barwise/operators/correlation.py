"""Correlations of daily returns within watchlists, rounded to three decimals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.kernels import pearson
from barwise.operators.panel import to_series
from barwise.operators.skew import salted_join
from barwise.operators.tiles import (
    compress_series,
    map_tiles,
    with_calendar_placeholders,
)
from barwise.operators.watchlists import BLOCK_SIZE, member_blocks, get_member_labels
from barwise.settings import MIN_SHARED_RETURNS

PAIR_SCHEMA = "ticker_a STRING, ticker_b STRING, n_dates BIGINT, correlation DOUBLE"


def compute_matrix_cells(
    histories: DataFrame,
    members: DataFrame,
    carry: bool = True,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute every cell of each watchlist's correlation matrix, including the diagonal.

    Returns are computed on the union of the members' dates. Only dates on which every member has a
    return are used, so the shortest history limits the sample for all. With ``carry``, closes are
    forward-filled over missing bars; without it, a gap excludes that date and the next. A cell is
    NULL if there are fewer than two dates or either series is constant.
    """
    cells = F.inline(F.arrays_zip("partners", "correlations")).alias(
        "ticker_b", "correlation"
    )
    partial_rows = _compute_partial_rows(histories, members, carry, block_size)
    exploded = partial_rows.select(
        "watchlist_id", F.col("ticker").alias("ticker_a"), "n_dates", cells
    )
    return exploded.select(
        "watchlist_id", "ticker_a", "ticker_b", "n_dates", "correlation"
    )


def build_correlation_table(
    histories: DataFrame, members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build one row per member, with its ``correlations`` to all members in ticker order."""
    full_row = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("partners", "correlations")))
    )
    return (
        _compute_partial_rows(histories, members, True, block_size)
        .groupBy("watchlist_id", "ticker", "n_dates")
        .agg(full_row["correlations"].alias("correlations"))
    )


def _compute_partial_rows(
    histories: DataFrame, members: DataFrame, carry: bool, size: int
) -> DataFrame:
    return map_tiles(
        with_calendar_placeholders(
            member_blocks(members, compress_series(to_series(histories)), size), carry
        ),
        ["watchlist_id"],
        lambda tile: pearson.matrix_rows(tile, carry),
        "watchlist_id BIGINT, ticker STRING, n_dates BIGINT, partners ARRAY<STRING>, "
        "correlations ARRAY<DOUBLE>",
    )


def to_heatmap_cells(table: DataFrame) -> DataFrame:
    """Explode the output of ``build_correlation_table`` into cells labelled with both tickers."""
    labelled = salted_join(
        table, get_member_labels(table), ["watchlist_id"], spread_by="ticker"
    )
    cells = F.inline(F.arrays_zip("tickers", "correlations")).alias(
        "ticker_b", "correlation"
    )
    return labelled.select("watchlist_id", F.col("ticker").alias("ticker_a"), cells)


def build_watchlist_edges(
    returns: DataFrame,
    members: DataFrame,
    at_least: float = -1.0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build edges between a watchlist's members with correlation >= ``at_least`` on shared dates.

    Each tile emits only its maximum spanning forest, which has fewer edges than the tile has series.
    Connectivity and the spanning forest of the full graph are the same as with all pairs.
    """
    edges = map_tiles(
        member_blocks(members, returns, block_size),
        ["watchlist_id"],
        lambda tile: pearson.tile_spanning_forest(tile, at_least, MIN_SHARED_RETURNS),
        PAIR_SCHEMA,
    )
    return edges.groupBy("ticker_a", "ticker_b").agg(
        F.max("correlation").alias("correlation")
    )
