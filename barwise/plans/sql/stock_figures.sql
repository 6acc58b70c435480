-- Each stock's whole-period return and risk, rounded as published.
-- uses: stock_bars
SELECT ticker, count(r) AS n_returns,
       round_even((list(close ORDER BY date)[-1]
           / nullif(list(close ORDER BY date)[-252], 0) - 1) * 100 * 100, 0) / 100
           AS return_1y_pct,
       round_even(avg(r) * 252 * 100 * 100, 0) / 100 AS annualised_return_pct,
       round_even(stddev_samp(r) * sqrt(252) * 100 * 100, 0) / 100 AS annualised_volatility_pct,
       round_even((annualised_return_pct / 100 - 0.06)
           / nullif(annualised_volatility_pct / 100, 0) * 100, 0) / 100
           AS sharpe_ratio,
       round_even(min((close - peak) / nullif(peak, 0)) * 100 * 100, 0) / 100 AS max_drawdown_pct
FROM stock_bars GROUP BY ticker
