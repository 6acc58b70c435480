-- The bars of stocks, with the benchmark's return on the same date and their own deviation.
-- uses: bars
SELECT s.*, b.r AS benchmark_return, stddev_samp(s.r) OVER (PARTITION BY s.ticker) AS deviation,
       max(s.close) OVER (PARTITION BY s.ticker ORDER BY s.date) AS peak
FROM bars s LEFT JOIN bars b ON b.ticker = '^IDX' AND b.date = s.date
WHERE s.is_stock
