-- Keep each watchlist's correlations current, and show how they drift from month to month.
-- uses: aligned_returns
WITH paired AS (
    SELECT watchlist_id, date, date_trunc('month', date)::DATE AS month_start,
           a.ticker AS ticker_a, b.ticker AS ticker_b, a.aligned_return AS x, b.aligned_return AS y
    FROM aligned_returns a JOIN aligned_returns b USING (watchlist_id, date)
    WHERE a.is_complete AND b.is_complete AND a.ticker < b.ticker
)
SELECT watchlist_id, month_start, ticker_a, ticker_b, count(*) OVER own AS n_month_dates,
       CASE WHEN min(x) OVER own < max(x) OVER own AND min(y) OVER own < max(y) OVER own
           THEN corr(x, y) OVER own END AS month_correlation,
       count(*) OVER past AS n_dates,
       CASE WHEN min(x) OVER past < max(x) OVER past AND min(y) OVER past < max(y) OVER past
           THEN corr(x, y) OVER past END AS correlation
FROM paired
WINDOW own AS (PARTITION BY watchlist_id, ticker_a, ticker_b, month_start),
       past AS (PARTITION BY watchlist_id, ticker_a, ticker_b ORDER BY date)
QUALIFY date = max(date) OVER own
