-- List the stored closes that look like mistakes, one of which can ruin a stock's figures.
-- uses: bars
SELECT date, ticker, close, lag(close) OVER w AS close_before, lead(close) OVER w AS close_after,
       CASE WHEN close <= 0 THEN 'not_positive'
            WHEN close_before > 0 AND close_after > 0
             AND (close >= 5 * close_before AND close >= 5 * close_after
                  OR 5 * close <= close_before AND 5 * close <= close_after) THEN 'spike'
            WHEN close - high > 1e-6 * close OR low - close > 1e-6 * close THEN 'outside_range'
       END AS reason
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY reason IS NOT NULL
