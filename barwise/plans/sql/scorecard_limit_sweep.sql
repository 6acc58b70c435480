-- Try other RSI limits for the scorecard, and see how often they fire and how well.
-- uses: indicator_bars
WITH rules AS (
    SELECT 'BUY' AS side, 1 AS direction, unnest([30, 40, 50, 60]) AS rsi_limit
    UNION ALL SELECT 'SELL', -1, unnest([40, 50, 65, 70])
), outcomes AS (
    SELECT *, lead(close, 20) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1
                  AS outcome
    FROM indicator_bars
)
SELECT side, rsi_limit, count(ticker) AS n_signals, count(DISTINCT ticker) AS n_stocks,
       count(outcome) AS n_scored, avg(outcome) AS mean_forward_return,
       avg((sign(outcome) = direction)::INT) AS hit_rate
FROM rules LEFT JOIN outcomes
  ON sign(rsi_limit - rsi_14) = direction AND sign(macd_hist) = direction
 AND sign(close - ma_50) = direction
GROUP BY side, rsi_limit
