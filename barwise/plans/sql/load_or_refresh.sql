-- Serve each watchlist from its cache while that is fresh, or else from its latest download.
-- uses: source_freshness load_raw_csv quotes
WITH latest AS (
    SELECT watchlist_id, first(download_id ORDER BY fetched_at DESC, download_id DESC)
        AS download_id
    FROM downloads GROUP BY watchlist_id
), served AS (
    SELECT watchlist_id, ticker, date
    FROM source_freshness JOIN load_raw_csv USING (file_id) WHERE NOT is_stale
    UNION
    SELECT watchlist_id, ticker, date
    FROM source_freshness JOIN latest USING (watchlist_id) JOIN quotes USING (download_id)
    WHERE is_stale AND is_usable AND date BETWEEN '2023-07-04' AND '2025-07-02'
)
SELECT watchlist_id,
       CASE WHEN NOT is_stale THEN 'cache' WHEN count(date) > 0 THEN 'vendor' ELSE 'failed' END
           AS served_from,
       count(date) AS n_bars, count(DISTINCT ticker) AS n_tickers,
       min(date) AS first_date, max(date) AS last_date
FROM source_freshness LEFT JOIN served USING (watchlist_id)
GROUP BY watchlist_id, is_stale
