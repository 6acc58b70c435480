-- Correlate each pair of a watchlist's members over the days on which all really traded.
-- uses: member_grid
WITH moved AS (
    SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS r
    FROM member_grid WINDOW w AS (PARTITION BY watchlist_id, ticker ORDER BY date)
), complete AS (
    SELECT watchlist_id, ticker, date,
           CASE WHEN count(r) OVER (PARTITION BY watchlist_id, date) = n_members THEN r END AS x
    FROM moved
)
SELECT watchlist_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(a.x) AS n_dates,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x)
            THEN round_even(corr(a.x, b.x) * 1000, 0) / 1000 END AS correlation
FROM complete a JOIN complete b USING (watchlist_id, date)
WHERE a.ticker < b.ticker
GROUP BY watchlist_id, a.ticker, b.ticker
