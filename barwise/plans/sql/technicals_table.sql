-- Give each stock bar its RSI, MACD, Bollinger bands and moving averages.
-- uses: indicator_bars
SELECT date, ticker, rsi_14, macd, macd_signal, macd_hist, bb_upper, bb_mid, bb_lower, ma_50, ma_200
FROM indicator_bars
