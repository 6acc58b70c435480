-- Keep each stock's peak, drawdowns and rolling volatility current.
-- uses: stock_bars risk_table
SELECT ticker, date, peak AS peak_close, (close - peak) / nullif(peak, 0) AS drawdown,
       max_drawdown, rolling_volatility_30d
FROM stock_bars JOIN risk_table USING (ticker, date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
