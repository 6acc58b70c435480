-- Give each stock bar its daily and cumulative return, and its excess over the benchmark.
-- uses: stock_bars
SELECT date, ticker, r AS daily_return,
       CASE WHEN r IS NOT NULL THEN product(1 + r) OVER (PARTITION BY ticker ORDER BY date) - 1 END
           AS cumulative_return,
       benchmark_return, r - benchmark_return AS alpha
FROM stock_bars
