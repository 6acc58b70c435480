-- Correlate the daily returns of each watchlist's members, carrying closes over gaps.
-- uses: aligned_returns correlation_heatmap
SELECT watchlist_id, ticker_a AS ticker, n_dates, list(correlation ORDER BY ticker_b)
    AS correlations
FROM correlation_heatmap JOIN (
    SELECT watchlist_id, count(DISTINCT date) FILTER (is_complete) AS n_dates
    FROM aligned_returns GROUP BY watchlist_id
) USING (watchlist_id)
GROUP BY watchlist_id, ticker_a, n_dates
