-- Turn each watchlist's published correlation matrix into labelled cells.
-- uses: aligned_returns
SELECT watchlist_id, ticker_a, ticker_b,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
           THEN round_even(corr(x, y) * 1000, 0) / 1000 END
           AS correlation
FROM (
    SELECT watchlist_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
           CASE WHEN a.is_complete THEN a.aligned_return END AS x,
           CASE WHEN a.is_complete THEN b.aligned_return END AS y
    FROM aligned_returns a JOIN aligned_returns b USING (watchlist_id, date)
)
GROUP BY watchlist_id, ticker_a, ticker_b
