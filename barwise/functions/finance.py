"""Return and risk calculations. Division by a zero price returns NULL."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.settings import BARS_PER_YEAR, RISK_FREE_RATE


def price_return(later: Column, earlier: Column) -> Column:
    """Compute the simple return from the ``earlier`` price to the ``later`` one, as a fraction."""
    return F.try_divide(later, earlier) - 1


def rebase_price(price: Column, first_price: Column, base: float = 100) -> Column:
    """Rebase a price so that its series starts at ``base``."""
    return F.try_divide(price, first_price) * base


def excess_return(asset_return: Column, benchmark_return: Column) -> Column:
    """Compute alpha as a simple difference of returns, without adjusting for beta."""
    return asset_return - benchmark_return


def compound_return(returns: Column) -> Column:
    """Aggregate non-null ``returns`` into a compound return, or NULL if there are none."""
    return F.product(1 + returns) - 1


def drawdown(price: Column, peak: Column) -> Column:
    """Compute the drawdown from ``peak`` to ``price`` as a fraction of the peak."""
    return F.try_divide(price - peak, peak)


def annualised_mean(daily_mean: Column) -> Column:
    """Annualise a mean daily return without compounding."""
    return daily_mean * BARS_PER_YEAR


def annualised_deviation(daily_stddev: Column) -> Column:
    """Annualise the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(BARS_PER_YEAR)


def sharpe_ratio(
    annual_return: Column,
    annual_volatility: Column,
    risk_free_rate: float = RISK_FREE_RATE,
) -> Column:
    """Compute the return above the risk-free rate per unit of volatility; inputs are fractions."""
    return F.try_divide(annual_return - risk_free_rate, annual_volatility)
