-- Measure each member against the benchmark that its watchlist chose.
-- uses: bars members
SELECT watchlist_id, own.ticker, benchmark_ticker, count(own.r - b.r) AS n_days,
       avg(own.r - b.r) * 252 AS annualised_alpha, avg((own.r > b.r)::INT) AS beat_rate,
       stddev_samp(own.r - b.r) * sqrt(252) AS tracking_error
FROM watchlists JOIN members USING (watchlist_id) JOIN bars own USING (ticker)
LEFT JOIN bars b ON b.ticker = benchmark_ticker AND b.date = own.date
GROUP BY watchlist_id, own.ticker, benchmark_ticker
