"""Exact top-k search for each series' most correlated peers.

Every pair is first estimated in single precision with a known error bound. Only pairs that could
still reach the top k are then computed in full precision, so pruning never changes the result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from barwise.kernels import estimates, grids
from barwise.kernels.estimates import Block

_PEER_SORT_KEYS = [
    ("row", "ascending"),
    ("correlation", "descending"),
    ("ticker_b", "ascending"),
]


def best_peers(
    series: pa.RecordBatch,
    market: Iterable[pa.RecordBatch],
    n_peers: int,
    min_dates: int,
    block_size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``n_peers`` most correlated peers of each series across all market blocks."""
    offsets = range(0, len(series), block_size)
    searches = [
        _TopPeerSearch(Block(series[offset : offset + block_size]), n_peers, min_dates)
        for offset in offsets
    ]
    for market_block in map(Block, market):
        for search in searches:
            search.meet(market_block)
    for search in searches:
        yield from search.pairs()


class _TopPeerSearch:
    """Running top-k peers for each series in a block."""

    def __init__(self, block: Block, n_peers: int, min_dates: int) -> None:
        self.block = block
        self.n_peers = n_peers
        self.min_dates = min_dates
        self._best: list[pa.RecordBatch] = []
        # Each series' k-th best correlation, or -2 (below any correlation) until it has k peers.
        self._to_beat = np.full(len(block.tickers), -2.0)

    def meet(self, other: Block) -> None:
        """Merge candidates from another block into the running top k."""
        days = np.intersect1d(self.block.days, other.days)
        if len(days) < self.min_dates:
            return
        i, j = self._hopeful_pairs(other, days)
        if not len(i):
            return
        correlations, n_dates = estimates.in_full(
            self.block, other, days, i, j, self.min_dates
        )
        candidates = pa.record_batch(
            {
                "row": i,
                "ticker_b": other.tickers.take(j),
                "n_dates": n_dates,
                "correlation": correlations,
            }
        ).filter(~np.isnan(correlations))
        ranked = pa.Table.from_batches([*self._best, candidates]).sort_by(
            _PEER_SORT_KEYS
        )
        rank = grids.positions_within_rows(np.asarray(ranked["row"])) + 1
        self._best = ranked.filter(rank <= self.n_peers).to_batches()
        kth_peers = ranked.filter(rank == self.n_peers)
        self._to_beat[np.asarray(kth_peers["row"])] = np.asarray(
            kth_peers["correlation"]
        )

    def pairs(self) -> Iterator[pa.RecordBatch]:
        """Yield the top pairs as ``ticker_a``, ``ticker_b``, ``n_dates`` and ``correlation``."""
        for batch in self._best:
            yield batch.set_column(0, "ticker_a", self.block.tickers.take(batch["row"]))

    def _hopeful_pairs(
        self, other: Block, days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pair indices, pruning pairs that cannot reach the top ``n_peers``.

        The cutoff accounts for both earlier results and the other estimates in this block.
        """
        approx_corr = estimates.estimate_block_correlations(
            self.block, other, days, self.min_dates
        )
        approx_corr[self.block.also_in(other)] = -np.inf
        margin = estimates.error_margin(days)
        rows = np.flatnonzero(~(approx_corr.max(axis=1) < self._to_beat - margin))
        approx_corr = approx_corr[rows]
        thresholds = self._to_beat[rows]
        if len(other.tickers) >= self.n_peers:
            partitioned = np.partition(
                np.fmax(approx_corr, -np.inf), -self.n_peers, axis=1
            )
            thresholds = np.maximum(thresholds, partitioned[:, -self.n_peers])
        i, j = np.nonzero(~(approx_corr < (thresholds - margin)[:, None]))
        return rows[i], j
