"""Market-wide similarity search for each stock's most correlated peers.

Correlations use only the dates on which both stocks have a return; missing values are not imputed.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.kernels.best_peers import best_peers
from barwise.kernels.close_peers import verified_pairs
from barwise.kernels.signatures import Signatures
from barwise.operators.correlation import PAIR_SCHEMA
from barwise.operators.ranking import top_per_group
from barwise.operators.returns import get_nonconstant_stock_returns
from barwise.settings import MIN_SHARED_RETURNS
from barwise.sources.files import arrow_path
from barwise.sources.workspace import materialise

BLOCK_SIZE = 1024
# Maximum blocks a task holds in memory. Holding several amortises the cost of scanning the market.
BLOCKS_PER_TASK = 8

_SERIES_COLUMNS = ["ticker", "dates", "values"]

# Takes a task's query series and an iterator of market blocks, and yields batches of pairs.
SearchFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def find_exact_peers(
    histories: DataFrame, n_peers: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each stock's ``n_peers`` most correlated peers, breaking ties by ascending ticker.

    The exact search is quadratic in the number of stocks, but the shuffle size is not: each task
    keeps only the running top peers for each of its stocks.
    """
    series = get_nonconstant_stock_returns(histories).select(_SERIES_COLUMNS)
    # Block comparison is fastest when the series within each block share the same dates.
    calendar_order = [
        F.array_min("dates"),
        F.array_max("dates"),
        F.size("dates"),
        "ticker",
    ]
    search_fn = partial(
        best_peers, n_peers=n_peers, min_dates=MIN_SHARED_RETURNS, block_size=block_size
    )
    pairs = _search_market(series, calendar_order, block_size, search_fn, PAIR_SCHEMA)
    return _rename_pair_columns(_best(pairs, n_peers)).select(
        "ticker", "place", "peer", "correlation", "n_dates"
    )


def find_approximate_peers(
    histories: DataFrame,
    n_peers: int = 5,
    signatures: Signatures = Signatures(at_least=0.7),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find up to ``n_peers`` peers per stock that meet the ``signatures`` correlation threshold.

    Reported correlations are exact, but only stocks with similar signatures are compared, so a few
    pairs are missed.
    """
    verified = verify_candidates(histories, n_peers, signatures, block_size)
    top_pairs = _best(
        verified.where(F.col("correlation") >= signatures.at_least), n_peers
    )
    return _rename_pair_columns(top_pairs).select("ticker", "peer", "correlation")


def verify_candidates(
    histories: DataFrame,
    n_peers: int,
    signatures: Signatures,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs the approximate search checks, with the exact ``correlation`` if strong.

    Each task indexes its own stocks' signatures and verifies candidates locally, so neither buckets
    nor candidates are shuffled. Probing stops once a stock has enough peers, so a large cluster of
    similar stocks costs only a few pairs per stock and candidates never need to be truncated.
    """
    series = get_nonconstant_stock_returns(histories).select(_SERIES_COLUMNS)
    signatures = signatures.for_market(series.count())
    search_fn = partial(
        verified_pairs,
        n_peers=n_peers,
        signatures=signatures,
        min_dates=MIN_SHARED_RETURNS,
    )
    schema = "ticker_a STRING, ticker_b STRING, correlation DOUBLE"
    return _search_market(series, ["ticker"], block_size, search_fn, schema)


def _search_market(
    series: DataFrame,
    order_by: Sequence[Column | str],
    block_size: int,
    search_fn: SearchFunction,
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on each partition against all market blocks, sorted by ``order_by``.

    Blocks are read one at a time from shared storage, so task memory is independent of market size.
    """
    materialised = materialise(series.orderBy(*order_by))
    files = sorted(unquote(uri) for uri in materialised.inputFiles())
    rows_per_task = BLOCKS_PER_TASK * block_size

    def read_market_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(arrow_path, files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(block_size)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_batch in _rebatch(batches, rows_per_task):
            yield from search_fn(
                query_batch, _rebatch(read_market_batches(), block_size)
            )

    # Leave headroom for uneven hash partitioning: an oversized task would scan the market twice.
    n_cores = series.sparkSession.sparkContext.defaultParallelism
    n_waves = max(math.ceil(1.05 * materialised.count() / rows_per_task / n_cores), 1)
    partitioned = materialised.repartition(
        n_waves * n_cores, "ticker"
    ).sortWithinPartitions(*order_by)
    return partitioned.mapInArrow(search_partition, schema)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``size`` rows. The final batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches(size)
        )
        while pending and len(pending[0]) == size:
            yield pending.pop(0)
    yield from pending


def _best(pairs: DataFrame, n_peers: int) -> DataFrame:
    return top_per_group(
        pairs, ["ticker_a"], [F.desc("correlation"), "ticker_b"], n_peers
    )


def _rename_pair_columns(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed({"ticker_a": "ticker", "ticker_b": "peer"})
