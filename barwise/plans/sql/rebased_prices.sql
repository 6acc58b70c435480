-- Scale every series to start at 100, so that all can share one chart.
-- uses: bars
SELECT date, ticker,
       close / nullif(first(close) OVER (PARTITION BY ticker ORDER BY date), 0) * 100 AS rebased
FROM bars
