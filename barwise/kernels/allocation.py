"""Long-only minimum-variance portfolio weights for one set of return series.

The covariance is C = XX' + ridge * I, with one row of X per member. The optimal weights are
proportional to the amounts (unnormalised weights) v >= 0 that minimise v'Cv - 2 * sum(v).

Given the portfolio exposure y = X'v, each amount is computed independently as
max(1 - x'y, 0) / ridge. The optimal y minimises the convex *cost* y'y + ridge * v'v, and for any
y, 1 / cost is a lower bound on the minimum variance. Blocks of members therefore only emit partial
sums by date, Newton's method on y solves a system of at most n_dates by n_dates, and the bound
provides the stopping criterion.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwise.kernels import grids

# Added to each variance so that constant or identical series still have a unique solution.
RIDGE = 1e-6
# Relative optimality gap tolerances: the default, and a looser one for when rounding error stalls
# progress.
GAP, LAST_GAP = 1e-9, 5e-4

# A kernel that takes a block of members and their watchlist's single-row search state.
BlockKernel = Callable[[pa.Table, pa.Table], pa.Table]

# Line search step sizes, tried when the full step does not reduce the cost.
_STEP_SIZES = 2.0 ** -np.arange(0.25, 40, 0.25)
_ROUNDING_TOLERANCE = 1e-9
_STATE_COLUMNS = ("watchlist_id", "n_shards", "trial", "best", "best_cost")


def compute_exposures(block: pa.Table, min_dates: int) -> pa.Table:
    """Compute each member's ``exposure`` (its row of X) over the dates with no missing values.

    The result is empty if there are fewer than ``min_dates`` such dates. ``amount`` is the member's
    unnormalised weight when its block is optimised in isolation.
    """
    returns = grids.complete_columns(grids.to_grid(block["dates"], block["values"])[1])
    n_dates = returns.shape[1]
    is_member = block["ticker"].is_valid().to_numpy() & (n_dates >= min_dates)
    exposures = [
        (row - row.mean()) / np.sqrt(n_dates - 1) for row in returns[is_member]
    ]
    members = block.select(["watchlist_id", "n_shards", "block", "ticker"]).filter(
        is_member
    )
    members = members.append_column(
        "exposure", pa.array(exposures, pa.list_(pa.float64()))
    )
    return members.append_column(
        "amount",
        [solve_optimal_amounts(np.reshape(exposures, (len(exposures), n_dates)))],
    )


def own_mix(members: pa.Table) -> pa.Table:
    """Build a search state whose trial point is the exposure of this block's optimal portfolio."""
    exposure = members["amount"].to_numpy() @ _matrix(members)
    keys = {name: members[name][:1] for name in _STATE_COLUMNS[:2]}
    return pa.table(
        {**keys, "trial": [exposure], "best": [exposure], "best_cost": [np.inf]}
    )


def initialise_search(states: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    """Initialise a watchlist's search at the mean of its per-block optimal exposures."""
    total, n_blocks = 0, 0
    for batch in states:
        total = total + _matrix(batch, "trial").sum(axis=0)
        n_blocks = n_blocks + len(batch)
    return _build_state_batch(batch, total / n_blocks, total / n_blocks, np.inf)


def report(members: pa.Table, search: pa.Table) -> pa.Table:
    """Compute a block's partial ``sums`` and a ``factor`` F for its members with positive amounts.

    F'F equals X'X for those members, and F has no more rows than columns.
    """
    x, amounts = _evaluate_trial(members, search)
    (trial,), (best,) = _matrix(search, "trial"), _matrix(search, "best")
    step_residuals = (1 - x @ best)[:, None] - np.outer(x @ (trial - best), _STEP_SIZES)
    penalties = (step_residuals.clip(0) ** 2).sum(axis=0) / RIDGE
    sums = np.r_[amounts.sum(), RIDGE * amounts @ amounts, amounts @ x, penalties]
    factor = _qr_compress(x[amounts > 0])
    columns = {name: search[name] for name in _STATE_COLUMNS}
    return pa.table({**columns, "sums": [sums], "factor": [factor.ravel()]})


def advance_search(partials: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge a watchlist's partial results, then stop if converged, take a Newton step or backtrack."""
    sums, factors = 0, []
    for batch in partials:
        (trial,), (best,) = _matrix(batch[:1], "trial"), _matrix(batch[:1], "best")
        factors.append(batch["factor"].flatten().to_numpy().reshape(-1, len(trial)))
        sums = sums + _matrix(batch, "sums").sum(axis=0)
        factors = [_qr_compress(np.vstack(factors))]
    (total, penalty), exposure, penalties = np.split(sums, [2, 2 + len(trial)])
    cost = trial @ trial + penalty
    best_cost = batch["best_cost"][0].as_py()
    variance = (exposure @ exposure + penalty) / total**2 if total else np.inf
    is_stalled = abs(cost / best_cost - 1) < 1e-12
    has_converged = bool(variance * cost <= 1 + (LAST_GAP if is_stalled else GAP))
    if has_converged:
        state = _build_state_batch(batch, trial, trial, cost)
    elif cost < best_cost:
        _, s, vt = np.linalg.svd(factors[0], full_matrices=False)
        state = _build_state_batch(
            batch,
            exposure - (vt @ (exposure - trial) * s**2 / (s**2 + RIDGE)) @ vt,
            trial,
            cost,
        )
    else:
        candidates = best + np.outer(_STEP_SIZES, trial - best)
        costs = (candidates**2).sum(axis=1) + penalties
        state = _build_state_batch(batch, candidates[costs.argmin()], best, best_cost)
    metrics = {"total": [total], "variance": [variance], "is_settled": [has_converged]}
    return pa.record_batch({name: state[name] for name in _STATE_COLUMNS} | metrics)


def weights(members: pa.Table, search: pa.Table) -> pa.Table:
    """Return each member's ``weight`` and the portfolio ``variance`` from a converged search."""
    n_dates = len(search["trial"][0])
    variance = search["variance"][0].as_py()
    return pa.table(
        {
            "watchlist_id": members["watchlist_id"],
            "ticker": members["ticker"],
            "n_dates": np.full(len(members), n_dates),
            "weight": _evaluate_trial(members, search)[1] / search["total"][0].as_py(),
            "variance": np.full(len(members), variance),
        }
    )


def _matrix(table: pa.Table | pa.RecordBatch, col_name: str = "exposure") -> np.ndarray:
    return np.stack(table[col_name].to_numpy(zero_copy_only=False))


def _build_state_batch(
    template: pa.RecordBatch, trial: np.ndarray, best: np.ndarray, cost: float
) -> pa.RecordBatch:
    keys = {name: template[name][:1] for name in _STATE_COLUMNS[:2]}
    return pa.record_batch(
        {**keys, "trial": [trial], "best": [best], "best_cost": [cost]}
    )


def _evaluate_trial(
    members: pa.Table, search: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's matrix X, which may be empty, and its amounts at the trial point."""
    (trial,), block_amounts = _matrix(search, "trial"), members["amount"].to_numpy()
    x = np.asarray(pc.list_flatten(members["exposure"])).reshape(-1, len(trial))
    # Reuse the known amounts at the block's optimum; dividing by the ridge would lose precision.
    is_block_optimum = np.linalg.norm(
        block_amounts @ x - trial
    ) <= _ROUNDING_TOLERANCE * np.linalg.norm(trial)
    return x, block_amounts if is_block_optimum else (1 - x @ trial).clip(0) / RIDGE


def _qr_compress(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix, mode="r") if len(matrix) > matrix.shape[1] else matrix


def solve_optimal_amounts(x: np.ndarray) -> np.ndarray:
    """Find a block's optimal amounts by block principal pivoting (Júdice and Pires, 1994).

    Members that violate the optimality conditions move into or out of the held set: all at once
    while that reduces the violations, then one at a time, which cannot cycle.
    """
    is_held = np.ones(len(x), dtype=bool)
    min_violations, retries_left = len(x) + 1, 0
    for _ in range(100 * (len(x) + 1)):
        amounts = np.zeros(len(x))
        amounts[is_held] = _solve_unconstrained_amounts(x[is_held])
        violations = np.flatnonzero(
            np.where(is_held, amounts < 0, x @ (amounts @ x) < 1 - 1e-6)
        )
        if not len(violations):
            return amounts
        min_violations, retries_left = (
            (len(violations), 3)
            if len(violations) < min_violations
            else (min_violations, retries_left - 1)
        )
        is_held[violations if retries_left >= 0 else violations[-1]] ^= True
    raise ArithmeticError("The minimum-variance weights did not settle.")


def _solve_unconstrained_amounts(x: np.ndarray) -> np.ndarray:
    """Solve Cv = 1, using the Woodbury identity when there are fewer dates than members."""
    n_members, n_dates = x.shape
    if n_members <= n_dates:
        return np.linalg.solve(x @ x.T + RIDGE * np.eye(n_members), np.ones(n_members))
    return (
        1 - x @ np.linalg.solve(x.T @ x + RIDGE * np.eye(n_dates), x.sum(axis=0))
    ) / RIDGE
