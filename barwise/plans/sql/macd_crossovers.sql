-- List the bars on which a stock's trend turns bullish or bearish.
-- uses: indicator_bars
SELECT date, ticker, close, trend, macd, macd_hist
FROM indicator_bars WHERE bar_no >= 34
QUALIFY trend <> lag(trend) OVER (PARTITION BY ticker ORDER BY date)
