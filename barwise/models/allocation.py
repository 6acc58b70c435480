"""Long-only minimum-variance portfolio weights for each watchlist.

All watchlists use the same solver, and each task holds at most one block of members. Newton's
method alternates between per-block computations and one small system per watchlist
(``barwise.kernels.allocation``) until an optimality bound confirms convergence.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.finance import annualised_deviation
from barwise.kernels import allocation
from barwise.operators.panel import union_all
from barwise.operators.returns import to_return_series
from barwise.operators.skew import explode_shards
from barwise.operators.tiles import with_calendar_placeholders
from barwise.operators.watchlists import BLOCK_KEY, member_blocks
from barwise.settings import MIN_SHARED_RETURNS
from barwise.sources.workspace import materialise

BLOCK_SIZE = 1000
MAX_ITERATIONS = 200

_BLOCK_SCHEMA = "watchlist_id BIGINT, n_shards INT"
_MEMBERS_SCHEMA = (
    f"{_BLOCK_SCHEMA}, block INT, ticker STRING, exposure ARRAY<DOUBLE>, amount DOUBLE"
)
_STATE_SCHEMA = (
    f"{_BLOCK_SCHEMA}, trial ARRAY<DOUBLE>, best ARRAY<DOUBLE>, best_cost DOUBLE"
)
_SEARCH_SCHEMA = f"{_STATE_SCHEMA}, total DOUBLE, variance DOUBLE, is_settled BOOLEAN"
_BLOCK_RESULT_SCHEMA = f"{_STATE_SCHEMA}, sums ARRAY<DOUBLE>, factor ARRAY<DOUBLE>"
_WEIGHTS_SCHEMA = (
    "watchlist_id BIGINT, ticker STRING, n_dates BIGINT, weight DOUBLE, variance DOUBLE"
)


def minimum_variance_weights(
    histories: DataFrame, members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each member's ``weight`` and the portfolio volatility over the members' common dates.

    Watchlists with too few common dates are omitted.
    """
    blocks = member_blocks(members, to_return_series(histories), block_size)
    blocks = with_calendar_placeholders(blocks, carry=False)
    exposures = materialise(
        blocks.groupBy(*BLOCK_KEY).applyInArrow(
            lambda block: allocation.compute_exposures(block, MIN_SHARED_RETURNS),
            _MEMBERS_SCHEMA,
        )
    )

    def apply_to_blocks(
        states: DataFrame, kernel: allocation.BlockKernel, schema: str
    ) -> DataFrame:
        matched_exposures = exposures.join(
            states.select("watchlist_id"), "watchlist_id", "semi"
        )
        states_by_block = states.withColumn("block", explode_shards()).groupBy(
            *BLOCK_KEY
        )
        return (
            matched_exposures.groupBy(*BLOCK_KEY)
            .cogroup(states_by_block)
            .applyInArrow(kernel, schema)
        )

    def initialise_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield allocation.initialise_search(batches)

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield allocation.advance_search(batches)

    block_portfolios = exposures.groupBy(*BLOCK_KEY).applyInArrow(
        allocation.own_mix, _STATE_SCHEMA
    )
    states = materialise(
        block_portfolios.groupBy("watchlist_id").applyInArrow(
            initialise_state, _STATE_SCHEMA
        )
    )
    converged = []
    for _ in range(MAX_ITERATIONS):
        block_results = apply_to_blocks(states, allocation.report, _BLOCK_RESULT_SCHEMA)
        states = materialise(
            block_results.groupBy("watchlist_id").applyInArrow(
                update_state, _SEARCH_SCHEMA
            )
        )
        converged.append(states.where("is_settled"))
        states = states.where(~F.col("is_settled"))
        if states.isEmpty():
            weights = apply_to_blocks(
                union_all(converged), allocation.weights, _WEIGHTS_SCHEMA
            )
            volatility = annualised_deviation(F.sqrt("variance"))
            return weights.withColumn("annualised_volatility", volatility).drop(
                "variance"
            )
    raise ArithmeticError(
        f"The minimum-variance weights did not settle in {MAX_ITERATIONS} rounds."
    )
