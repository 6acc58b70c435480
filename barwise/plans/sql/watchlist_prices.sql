-- Refresh the stale watchlist stores, then list the bars that every store holds.
-- uses: source_freshness load_raw_csv quotes
WITH latest AS (
    SELECT watchlist_id, download_id FROM downloads
    QUALIFY row_number() OVER (
        PARTITION BY watchlist_id ORDER BY fetched_at DESC, download_id DESC
    ) = 1
), downloaded AS (
    SELECT watchlist_id, date, ticker, open, high, low, close, volume,
           TIMESTAMP '2025-07-03 12:00:00' AS stored_at
    FROM source_freshness JOIN latest USING (watchlist_id) JOIN quotes USING (download_id)
    WHERE is_stale AND is_usable AND date BETWEEN '2023-07-04' AND '2025-07-02'
    QUALIFY row_number() OVER (
        PARTITION BY watchlist_id, ticker, date
        ORDER BY fetched_at DESC, frame_id DESC, quote_no DESC
    ) = 1
)
SELECT * FROM downloaded
UNION ALL
SELECT watchlist_id, date, ticker, open, high, low, close, volume, modified_at
FROM source_freshness JOIN csv_files USING (watchlist_id, file_id) JOIN load_raw_csv USING (file_id)
ANTI JOIN downloaded USING (watchlist_id)
QUALIFY row_number() OVER (PARTITION BY watchlist_id, ticker, date ORDER BY line_no DESC) = 1
