-- Keep each stock bar's return and its excess over the benchmark current.
-- uses: feed_returns
SELECT s.date, s.ticker, s.r AS daily_return, b.r AS benchmark_return, s.r - b.r AS alpha
FROM feed_returns s LEFT JOIN feed_returns b ON b.ticker = '^IDX' AND b.date = s.date
WHERE NOT starts_with(s.ticker, '^')
