-- Give the facts behind each watchlist's commentary: mood, warnings and best performer.
-- uses: members summary_table
SELECT watchlist_id, count(*) AS n_stocks,
       count(*) FILTER (macd_signal = 'Bullish') AS n_bullish,
       count(*) FILTER (current_rsi > 70) AS n_overbought,
       count(*) FILTER (current_rsi < 30) AS n_oversold,
       count(*) FILTER (signal_scorecard = 'BUY') AS n_buy,
       count(*) FILTER (signal_scorecard = 'SELL') AS n_sell,
       first(ticker ORDER BY return_1y_pct DESC, ticker) FILTER (return_1y_pct IS NOT NULL)
           AS standout_ticker,
       max(return_1y_pct) AS standout_return_pct
FROM members JOIN summary_table USING (ticker) GROUP BY watchlist_id
