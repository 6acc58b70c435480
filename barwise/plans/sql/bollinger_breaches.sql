-- List the closes that broke out of their Bollinger bands.
-- uses: indicator_bars
SELECT date, ticker, close, bb_upper, bb_lower, if(close > bb_upper, 'upper', 'lower') AS side,
       (close - bb_lower) / (bb_upper - bb_lower) AS percent_b
FROM indicator_bars WHERE greatest(close - bb_upper, bb_lower - close) > 1e-9 * abs(close)
