-- Show what each download brought for each ticker that it asked for.
-- uses: quotes
WITH counted AS (
    SELECT download_id, ticker, count(DISTINCT date) FILTER (close IS NOT NULL) AS n_rows,
           min(date) FILTER (close IS NOT NULL) AS first_date,
           max(date) FILTER (close IS NOT NULL) AS last_date,
           CASE WHEN n_rows > 0 THEN 'ok' WHEN count(date) > 0 THEN 'empty' ELSE 'missing' END
               AS status
    FROM (SELECT download_id, unnest(tickers) AS ticker FROM downloads)
    LEFT JOIN quotes USING (download_id, ticker)
    WHERE ticker IS NOT NULL
    GROUP BY download_id, ticker
)
SELECT *, max(n_rows) OVER (PARTITION BY download_id) = 0 AS download_failed FROM counted
