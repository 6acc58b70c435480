-- Sum up each stock in one row, ending in a BUY, HOLD or SELL.
-- uses: indicator_bars stock_figures
SELECT ticker, round_even(close * 100, 0) / 100 AS current_price,
       return_1y_pct, annualised_volatility_pct, sharpe_ratio, max_drawdown_pct,
       round_even(rsi_14 * 10, 0) / 10 AS current_rsi, trend AS macd_signal, signal_scorecard
FROM indicator_bars JOIN stock_figures USING (ticker) WHERE is_last
