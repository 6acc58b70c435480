-- Follow each watchlist day by day as an equally weighted portfolio, against its benchmark.
-- uses: bars portfolio_days
SELECT watchlist_id, d.date, n_members, p AS portfolio_return, value - 1 AS cumulative_return,
       b.r AS benchmark_return, p - b.r AS alpha
FROM portfolio_days d JOIN watchlists USING (watchlist_id)
LEFT JOIN bars b ON b.ticker = benchmark_ticker AND b.date = d.date
