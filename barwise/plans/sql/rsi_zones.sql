-- Mark each stock bar oversold, neutral or overbought, and say for how long it has been.
-- uses: indicator_bars
WITH zoned AS (
    SELECT *, CASE WHEN rsi_14 < 30 THEN 'oversold' WHEN rsi_14 > 70 THEN 'overbought'
                   WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS rsi_zone
    FROM indicator_bars
), runs AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, rsi_zone ORDER BY date) AS run
    FROM zoned
)
SELECT date, ticker, rsi_14, rsi_zone,
       nullif(count(rsi_zone) OVER (PARTITION BY ticker, rsi_zone, run ORDER BY date), 0)
           AS bars_in_zone
FROM runs
