-- Keep each stock's latest RSI, MACD and scorecard current.
-- uses: indicator_bars
SELECT ticker, date, bar_no AS n_bars, rsi_14, macd, macd_signal, ma_50, signal_scorecard
FROM indicator_bars WHERE is_last
