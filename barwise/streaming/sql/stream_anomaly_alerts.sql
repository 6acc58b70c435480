-- Keep a list of the moves that were large by their stock's past alone.
-- uses: stock_bars
SELECT date, ticker, r AS daily_return, 2 * stddev_samp(r) OVER past AS threshold,
       if(r > 0, 'Large gain', 'Large drop') AS anomaly_type
FROM stock_bars
WINDOW past AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(r) OVER past >= 30 AND abs(r) > threshold
