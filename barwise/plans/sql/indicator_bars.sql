-- Stock bars with all indicators. The recursion advances every stock one bar at a time.
-- uses: stock_bars
WITH RECURSIVE smoothed AS (
    SELECT ticker, bar_no, close, 0::DOUBLE AS gain, 0::DOUBLE AS loss,
           close AS fast, close AS slow, 0::DOUBLE AS signal
    FROM stock_bars WHERE bar_no = 1
    UNION ALL
    SELECT b.ticker, b.bar_no, b.close,
           s.gain + 1 / 14 * (greatest(b.close - s.close, 0) - s.gain),
           s.loss + 1 / 14 * (greatest(s.close - b.close, 0) - s.loss),
           s.fast + 2 / 13 * (b.close - s.fast) AS new_fast,
           s.slow + 2 / 27 * (b.close - s.slow) AS new_slow,
           CASE WHEN b.bar_no <= 26 THEN new_fast - new_slow
                ELSE s.signal + 2 / 10 * (new_fast - new_slow - s.signal) END
    FROM smoothed s JOIN stock_bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + 1
)
SELECT b.*,
       CASE WHEN bar_no < 14 THEN NULL WHEN loss = 0 THEN 100
            ELSE 100 - 100 / (1 + gain / loss) END AS rsi_14,
       CASE WHEN bar_no >= 26 THEN fast - slow END AS macd,
       CASE WHEN bar_no >= 34 THEN signal END AS macd_signal,
       macd - macd_signal AS macd_hist,
       CASE WHEN bar_no >= 20 THEN avg(b.close) OVER w20 END AS bb_mid,
       bb_mid + 2 * stddev_pop(b.close) OVER w20 AS bb_upper,
       bb_mid - 2 * stddev_pop(b.close) OVER w20 AS bb_lower,
       CASE WHEN bar_no < 50 THEN NULL
            WHEN min(b.close) OVER w50 = max(b.close) OVER w50 THEN b.close
            ELSE avg(b.close) OVER w50 END AS ma_50,
       CASE WHEN bar_no >= 200 THEN avg(b.close) OVER w200 END AS ma_200,
       CASE WHEN macd > macd_signal THEN 'Bullish' ELSE 'Bearish' END AS trend,
       CASE WHEN rsi_14 < 40 AND macd > macd_signal AND b.close > ma_50 THEN 'BUY'
            WHEN rsi_14 > 65 AND macd < macd_signal AND b.close < ma_50 THEN 'SELL'
            ELSE 'HOLD' END AS signal_scorecard,
       bar_no = count(*) OVER (PARTITION BY ticker) AS is_last
FROM stock_bars b JOIN smoothed USING (ticker, bar_no)
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING),
       w200 AS (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING)
