-- Split each stock's returns into what the benchmark explains and what is its own.
-- uses: stock_bars
WITH pairs AS (
    SELECT ticker, r, benchmark_return AS b FROM stock_bars WHERE r IS NOT NULL AND b IS NOT NULL
), lines AS (
    SELECT ticker, regr_slope(r, b) AS beta, regr_intercept(r, b) AS intercept,
           CASE WHEN min(r) < max(r) THEN regr_r2(r, b) END AS r_squared
    FROM pairs GROUP BY ticker HAVING count(*) >= 30 AND min(b) < max(b)
)
SELECT ticker, count(r) AS n_days, beta, intercept, r_squared,
       sqrt(252 * sum(pow(r - intercept - beta * b, 2)) / (count(r) - 2)) AS residual_volatility
FROM (SELECT DISTINCT ticker FROM stock_bars)
LEFT JOIN pairs USING (ticker) LEFT JOIN lines USING (ticker)
GROUP BY ticker, beta, intercept, r_squared
