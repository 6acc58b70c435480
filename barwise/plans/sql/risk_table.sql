-- Give each stock bar its rolling and full-period volatility and its worst drawdown so far.
-- uses: stock_bars
SELECT date, ticker,
       CASE WHEN count(r) OVER w30 = 30 THEN stddev_samp(r) OVER w30 * sqrt(252) END
           AS rolling_volatility_30d,
       deviation * sqrt(252) AS annualised_volatility,
       min((close - peak) / nullif(peak, 0)) OVER (PARTITION BY ticker ORDER BY date)
           AS max_drawdown
FROM stock_bars
WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
