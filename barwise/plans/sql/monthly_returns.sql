-- Give each stock's return per calendar month beside the benchmark's.
-- uses: bars
WITH months AS (
    SELECT ticker, is_stock, date_trunc('month', date)::DATE AS month_start,
           count(r) AS n_returns, product(1 + r) - 1 AS monthly_return
    FROM bars GROUP BY ALL
)
SELECT s.* EXCLUDE (is_stock), b.monthly_return AS benchmark_return
FROM months s LEFT JOIN months b ON b.ticker = '^IDX' AND b.month_start = s.month_start
WHERE s.is_stock
