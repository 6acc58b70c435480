-- Smooth every series' close over 12, 26, 50 and 200 bars.
-- uses: bars
WITH RECURSIVE smoothed AS (
    SELECT date, ticker, bar_no, close AS e12, close AS e26, close AS e50, close AS e200
    FROM bars WHERE bar_no = 1
    UNION ALL
    SELECT b.date, b.ticker, b.bar_no, e12 + 2 / 13 * (close - e12), e26 + 2 / 27 * (close - e26),
           e50 + 2 / 51 * (close - e50), e200 + 2 / 201 * (close - e200)
    FROM smoothed s JOIN bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + 1
)
SELECT date, ticker,
       CASE WHEN bar_no >= 12 THEN e12 END AS ema_12, CASE WHEN bar_no >= 26 THEN e26 END AS ema_26,
       CASE WHEN bar_no >= 50 THEN e50 END AS ema_50, CASE WHEN bar_no >= 200 THEN e200 END
           AS ema_200
FROM smoothed
