-- Publish, in date order, the moves of more than twice a stock's standard deviation.
-- uses: stock_bars
SELECT date, ticker, close, round_even(r * 100 * 100, 0) / 100 AS daily_return_pct,
       CASE WHEN r > 0 THEN 'Large gain' ELSE 'Large drop' END AS anomaly_type
FROM stock_bars WHERE abs(r) > 2 * deviation
