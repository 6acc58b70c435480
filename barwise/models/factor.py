"""The leading principal component of all stocks' standardised returns.

For the date-by-stock matrix Z, Z'Z grows quadratically with the number of stocks. The Gram matrix
ZZ' has the same nonzero eigenvalues, has only one row per date, and is a sum over stocks. Tasks
can therefore multiply by it without materialising Z, and the eigenvector is indexed by date.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.errors import BarwiseError
from barwise.kernels.grids import to_grid
from barwise.operators.returns import standardise_values, get_nonconstant_stock_returns

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


def compute_leading_factor(histories: DataFrame, max_vectors: int = 512) -> DataFrame:
    """Compute each stock's ``loading`` on the leading factor and the factor's ``explained_share``.

    Missing returns are imputed with the stock's mean. Loadings have unit norm and a nonnegative
    sum. Subspace iteration uses up to ``max_vectors`` date-indexed vectors, which bounds the data
    collected to the driver; a calendar with at most that many dates is solved in a single pass.
    """
    returns = get_nonconstant_stock_returns(histories)
    z_scores = returns.select("ticker", "dates", standardise_values().alias("values"))
    epoch_day = F.explode(F.transform("dates", lambda date: F.unix_date(date)))
    calendar = np.sort(
        [row[0] for row in returns.select(epoch_day).distinct().collect()]
    )
    if not len(calendar):
        return z_scores.selectExpr("ticker", "0D AS loading", "0D AS explained_share")

    eigenvalue, factor = _compute_leading_eigenpair(z_scores, calendar, max_vectors)
    weights = factor / np.sqrt(eigenvalue)

    @F.arrow_udf("DOUBLE")
    def compute_loading(dates: pa.Array, values: pa.Array) -> pa.Array:
        positions, block = _align_to_calendar(dates, values, calendar)
        return pa.array(block @ weights[positions])

    # The sum of squares of a standardised series of length n is n - 1.
    total_sum_squares = returns.agg(F.sum(F.col("moments.n") - 1)).first()[0]
    return z_scores.select(
        "ticker",
        compute_loading("dates", "values").alias("loading"),
        F.lit(eigenvalue / total_sum_squares).alias("explained_share"),
    )


def _align_to_calendar(
    dates: pa.Array, values: pa.Array, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    days, grid = to_grid(dates, values)
    return np.searchsorted(calendar, days), np.nan_to_num(grid)


def _compute_leading_eigenpair(
    z_scores: DataFrame, calendar: np.ndarray, max_vectors: int
) -> tuple[float, np.ndarray]:
    """Return the top eigenvalue and eigenvector of ZZ', signed for a nonnegative loading sum."""
    product = np.random.default_rng(0).standard_normal(
        (len(calendar), min(len(calendar), max_vectors))
    )
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product, daily_totals = _multiply_gram_matrix(z_scores, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(eigenvalues[-1])
        factor = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * factor)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, factor if daily_totals @ factor >= 0 else -factor
    raise BarwiseError(
        f"The market factor did not settle within {_MAX_ITERATIONS} passes."
    )


def _multiply_gram_matrix(
    z_scores: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ZZ' times ``basis`` and the row sums of Z in one pass over the stocks."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(calendar), basis.shape[1] + 1))
        for batch in batches:
            positions, block = _align_to_calendar(
                batch["dates"], batch["values"], calendar
            )
            total[positions, :-1] += block.T @ (block @ basis[positions])
            total[positions, -1] += block.sum(axis=0)
        yield pa.record_batch({"position": np.arange(len(total)), "sums": list(total)})

    partial_sums = z_scores.mapInArrow(
        compute_partial_sums, "position BIGINT, sums ARRAY<DOUBLE>"
    )
    rows = dict(
        partial_sums.groupBy("position")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    total = np.stack([rows[position].toArray() for position in range(len(calendar))])
    return total[:, :-1], total[:, -1]
